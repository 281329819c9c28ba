-- Airports per country and type, with GPS-coded count and elevation range.
SELECT iso_country, type, CAST(count(*) AS BIGINT) AS airports, CAST(count(gps_code) AS BIGINT) AS with_gps,
       min(elevation_ft) AS min_elevation, max(elevation_ft) AS max_elevation
FROM airport_codes GROUP BY iso_country, type
