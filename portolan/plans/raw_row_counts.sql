-- Row count of every raw table.
SELECT 'arrivals' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM arrivals
UNION ALL
SELECT 'city_temperatures' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM city_temperatures
UNION ALL
SELECT 'city_demographics' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM city_demographics
UNION ALL
SELECT 'airport_codes' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM airport_codes
UNION ALL
SELECT 'residence_codes' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM residence_codes
