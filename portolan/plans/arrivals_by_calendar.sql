-- Cleaned arrivals per calendar year and month of the decoded arrival date.
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
),
dated AS (SELECT CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0 AND arrdate BETWEEN -715509 AND 2936549
          THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS d FROM cleaned)
SELECT CAST(year(d) AS INTEGER) AS arrival_year, CAST(month(d) AS INTEGER) AS arrival_month,
       CAST(count(*) AS BIGINT) AS arrivals
FROM dated GROUP BY 1, 2
