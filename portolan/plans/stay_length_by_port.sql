-- Per admission port: stays, mean, interpolated median and 90th percentile of the stay in days.
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
),
stays AS (
    SELECT i94port, depdate - arrdate AS d FROM cleaned
    WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0 AND arrdate BETWEEN -715509 AND 2936549
      AND depdate IS NOT NULL AND NOT isnan(depdate) AND depdate >= arrdate
)
SELECT i94port, CAST(count(*) AS BIGINT) AS stays, avg(d) AS mean_days,
       quantile_cont(d, 0.5) AS median_days, quantile_cont(d, 0.9) AS p90_days
FROM stays GROUP BY i94port
