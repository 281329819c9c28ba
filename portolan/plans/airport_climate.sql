-- Every airport is compared with every city.
WITH readings AS (
    SELECT * FROM city_temperatures
    WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
    QUALIFY row_number() OVER (
        PARTITION BY dt, City, Country
        ORDER BY AverageTemperature, AverageTemperatureUncertainty NULLS LAST, Latitude, Longitude) = 1
),
cities AS (
    SELECT City, Country, Latitude, Longitude, avg(AverageTemperature) AS t,
           TRY_CAST(regexp_extract(Latitude, '^([0-9.]+)[NS]$', 1) AS DOUBLE) * CASE WHEN Latitude LIKE '%S' THEN -1 ELSE 1 END AS la,
           TRY_CAST(regexp_extract(Longitude, '^([0-9.]+)[EW]$', 1) AS DOUBLE) * CASE WHEN Longitude LIKE '%W' THEN -1 ELSE 1 END AS lo
    FROM readings GROUP BY ALL
),
airports AS (
    SELECT ident, TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS lo, TRY_CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS la
    FROM airport_codes
),
pairs AS (
    SELECT ident, City, Country, Latitude, Longitude, t,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.la - a.la) / 2), 2)
               + cos(radians(a.la)) * cos(radians(c.la)) * pow(sin(radians(c.lo - a.lo) / 2), 2)))) AS km
    FROM airports a JOIN cities c ON abs(a.la) <= 90 AND abs(a.lo) <= 180 AND abs(c.la) <= 90 AND abs(c.lo) <= 180
),
best AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY ident ORDER BY round(km, 9), City, Country, Latitude, Longitude) = 1
)
SELECT ident, City AS city, Country AS country, km AS distance_km, t AS average_temperature FROM airport_codes LEFT JOIN best USING (ident)
