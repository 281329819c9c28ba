-- Counts of cleaned arrivals with missing, zero, out-of-range or inconsistent dates.
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
)
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(arrdate IS NULL OR isnan(arrdate)) AS BIGINT) AS null_arrdate,
       CAST(count_if(coalesce(arrdate = 0, false)) AS BIGINT) AS zero_arrdate,
       CAST(count_if(arrdate IS NOT NULL AND NOT isnan(arrdate)
                     AND (arrdate < -715509 OR arrdate > 2936549)) AS BIGINT) AS out_of_range,
       CAST(count_if(depdate IS NULL OR isnan(depdate)) AS BIGINT) AS null_depdate,
       CAST(count_if((arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0 AND arrdate BETWEEN -715509 AND 2936549)
                     AND (depdate IS NOT NULL AND NOT isnan(depdate) AND depdate <> 0 AND depdate BETWEEN -715509 AND 2936549)
                     AND depdate < arrdate) AS BIGINT) AS dep_before_arr
FROM cleaned
