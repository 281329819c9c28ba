-- Cleaned arrivals and distinct residence codes per climate band of the code's mean temperature.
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
    SELECT c.i94res, count(*) AS arrivals,
           CASE WHEN any_value(t.temperature) IS NULL THEN 'unknown'
                WHEN any_value(t.temperature) < 10 THEN 'cold'
                WHEN any_value(t.temperature) < 20 THEN 'temperate' ELSE 'warm' END AS band
    FROM cleaned c LEFT JOIN code_temps t ON c.i94res = t.code
    GROUP BY c.i94res
),
bands(band) AS (VALUES ('cold'), ('temperate'), ('warm'), ('unknown'))
SELECT b.band, CAST(coalesce(sum(p.arrivals), 0) AS BIGINT) AS arrivals,
       CAST(count(p.i94res) AS BIGINT) AS countries
FROM bands b LEFT JOIN per_code p ON p.band = b.band
GROUP BY b.band
