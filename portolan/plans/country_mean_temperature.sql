-- Mean of kept readings per country as written, with the number of readings.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dt, City, Country
                                     ORDER BY AverageTemperature, AverageTemperatureUncertainty NULLS LAST,
                                              Latitude NULLS LAST, Longitude NULLS LAST) AS rn
        FROM city_temperatures
        WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
    ) WHERE rn = 1
)
SELECT Country, avg(AverageTemperature) AS average_temperature, CAST(count(*) AS BIGINT) AS readings
FROM kept GROUP BY Country
