-- Per airport column: values, distinct values, most frequent value as text (ties to the smallest) and its count.
WITH long AS (
    SELECT 'ident' AS "column", ident AS v FROM airport_codes
    UNION ALL
    SELECT 'type' AS "column", type AS v FROM airport_codes
    UNION ALL
    SELECT 'name' AS "column", name AS v FROM airport_codes
    UNION ALL
    SELECT 'elevation_ft' AS "column", CAST(CASE WHEN NOT isnan(elevation_ft) THEN elevation_ft END AS VARCHAR) AS v FROM airport_codes
    UNION ALL
    SELECT 'continent' AS "column", continent AS v FROM airport_codes
    UNION ALL
    SELECT 'iso_country' AS "column", iso_country AS v FROM airport_codes
    UNION ALL
    SELECT 'iso_region' AS "column", iso_region AS v FROM airport_codes
    UNION ALL
    SELECT 'municipality' AS "column", municipality AS v FROM airport_codes
    UNION ALL
    SELECT 'gps_code' AS "column", gps_code AS v FROM airport_codes
    UNION ALL
    SELECT 'iata_code' AS "column", iata_code AS v FROM airport_codes
    UNION ALL
    SELECT 'local_code' AS "column", local_code AS v FROM airport_codes
    UNION ALL
    SELECT 'coordinates' AS "column", coordinates AS v FROM airport_codes
),
freq AS (SELECT "column", v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY "column", v),
top AS (
    SELECT "column", v, c FROM (
        SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY c DESC, v) AS rn FROM freq
    ) WHERE rn = 1
),
per_column AS (SELECT "column", count(v) AS n, count(DISTINCT v) AS d FROM long GROUP BY "column")
SELECT p."column", CAST(p.n AS BIGINT) AS n, CAST(p.d AS BIGINT) AS "distinct", t.v AS top, CAST(t.c AS BIGINT) AS freq
FROM per_column p LEFT JOIN top t ON p."column" = t."column"
