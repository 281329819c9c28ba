-- Monthly mean of kept readings per country, with the number of distinct cities.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dt, City, Country
                                     ORDER BY AverageTemperature, AverageTemperatureUncertainty NULLS LAST,
                                              Latitude NULLS LAST, Longitude NULLS LAST) AS rn
        FROM city_temperatures
        WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
    ) WHERE rn = 1
)
SELECT Country, dt, CAST(count(DISTINCT City) AS BIGINT) AS cities, avg(AverageTemperature) AS average_temperature
FROM kept GROUP BY Country, dt
