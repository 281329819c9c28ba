-- One airport per (gps_code, local_code, name, iso_country), NULLs equal, smallest ident, without iata_code.
SELECT * EXCLUDE (rn, iata_code) FROM (
    SELECT *, row_number() OVER (PARTITION BY gps_code, local_code, name, iso_country ORDER BY ident) AS rn
    FROM airport_codes
) WHERE rn = 1
