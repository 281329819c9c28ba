-- Every residence_codes row with the mean temperature of the country of exactly that name.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dt, City, Country
                                     ORDER BY AverageTemperature, AverageTemperatureUncertainty NULLS LAST,
                                              Latitude NULLS LAST, Longitude NULLS LAST) AS rn
        FROM city_temperatures
        WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
    ) WHERE rn = 1
),
means AS (SELECT Country, avg(AverageTemperature) AS average_temperature FROM kept GROUP BY Country)
SELECT r.code, r.Name, m.average_temperature
FROM residence_codes r LEFT JOIN means m ON r.Name = m.Country
