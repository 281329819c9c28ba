-- One airport per (gps_code, local_code), NULLs equal, the smallest ident surviving, without iata_code.
SELECT * EXCLUDE (rn, iata_code) FROM (
    SELECT *, row_number() OVER (PARTITION BY gps_code, local_code ORDER BY ident) AS rn
    FROM airport_codes
) WHERE rn = 1
