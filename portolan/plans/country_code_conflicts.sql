-- Residence codes with two or more distinct names and the cleaned arrivals carrying them.
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
),
conflicts AS (
    SELECT code, count(DISTINCT Name) AS names FROM residence_codes
    WHERE Name IS NOT NULL GROUP BY code HAVING count(DISTINCT Name) >= 2
)
SELECT k.code, CAST(k.names AS BIGINT) AS names,
       CAST((SELECT count(*) FROM cleaned c WHERE c.i94res = CAST(k.code AS DOUBLE)) AS BIGINT) AS arrivals
FROM conflicts k
