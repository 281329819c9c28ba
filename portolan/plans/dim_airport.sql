-- Airports deduplicated on their two codes with ident, iso_country and iso_region renamed.
SELECT ident AS id, type, name, elevation_ft, continent, iso_country AS country, iso_region AS region,
       municipality, gps_code, local_code, coordinates
FROM (
    SELECT *, row_number() OVER (PARTITION BY gps_code, local_code ORDER BY ident) AS rn
    FROM airport_codes
) WHERE rn = 1
