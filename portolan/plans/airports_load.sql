-- Row count of the written airport table: one airport per pair of codes.
WITH n AS (SELECT count(*) AS c FROM (SELECT DISTINCT gps_code, local_code FROM airport_codes))
SELECT 'air_traffic' AS table_name, CAST(c AS BIGINT) AS row_count, c > 0 AS passed FROM n
