-- Per destination state, Pearson correlation across residence codes between temperature and arrivals there.
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dt, City, Country
                                     ORDER BY AverageTemperature, AverageTemperatureUncertainty NULLS LAST,
                                              Latitude NULLS LAST, Longitude NULLS LAST) AS rn
        FROM city_temperatures
        WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
    ) WHERE rn = 1
),
means AS (SELECT Country, avg(AverageTemperature) AS average_temperature FROM kept GROUP BY Country),
code_temps AS (
    SELECT CAST(r.code AS DOUBLE) AS code, avg(DISTINCT m.average_temperature) AS temperature
    FROM residence_codes r LEFT JOIN means m ON r.Name = m.Country
    GROUP BY 1
),
per_code AS (
    SELECT c.i94addr, c.i94res, count(*) AS arrivals, any_value(t.temperature) AS temperature
    FROM cleaned c JOIN code_temps t ON c.i94res = t.code
    WHERE c.i94res IS NOT NULL AND c.i94addr IS NOT NULL AND t.temperature IS NOT NULL
    GROUP BY c.i94addr, c.i94res
),
per_state AS (
    SELECT i94addr, CAST(count(*) AS BIGINT) AS countries,
           CASE WHEN count(*) < 2 OR stddev_samp(temperature) = 0 OR stddev_samp(arrivals) = 0 THEN NULL
                ELSE corr(temperature, arrivals) END AS correlation
    FROM per_code GROUP BY i94addr
)
SELECT s.i94addr AS state_code, CAST(coalesce(p.countries, 0) AS BIGINT) AS countries, p.correlation
FROM (SELECT DISTINCT i94addr FROM cleaned WHERE i94addr IS NOT NULL) s
LEFT JOIN per_state p ON s.i94addr = p.i94addr
