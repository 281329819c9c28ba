-- Per city: first and last month, months present, months without a usable reading, months read twice or more.
WITH per_month AS (
    SELECT City, Country, dt, count(*) AS n,
           max(CASE WHEN AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature) THEN 1 ELSE 0 END) AS valid
    FROM city_temperatures GROUP BY City, Country, dt
)
SELECT City, Country, min(dt) AS first_dt, max(dt) AS last_dt, CAST(count(*) AS BIGINT) AS months,
       CAST(count_if(valid = 0) AS BIGINT) AS missing, CAST(count_if(n > 1) AS BIGINT) AS repeated
FROM per_month GROUP BY City, Country
