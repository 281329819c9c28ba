-- Cleaned arrivals per ten-year age band and gender.
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
)
SELECT CASE WHEN i94bir IS NOT NULL AND NOT isnan(i94bir) AND i94bir >= 0
            THEN CAST(floor(i94bir / 10) * 10 AS INTEGER) END AS age_band,
       gender, CAST(count(*) AS BIGINT) AS arrivals
FROM cleaned GROUP BY 1, 2
