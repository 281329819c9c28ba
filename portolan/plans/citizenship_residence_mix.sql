-- Per residence code: arrivals, arrivals of another citizenship, and the most frequent other citizenship.
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
),
pairs AS (
    SELECT i94res, i94cit, count(*) AS n FROM cleaned WHERE i94res IS NOT NULL GROUP BY i94res, i94cit
),
top AS (
    SELECT i94res, i94cit, n FROM (
        SELECT *, row_number() OVER (PARTITION BY i94res ORDER BY n DESC, i94cit) AS rn
        FROM pairs WHERE i94cit IS NOT NULL AND i94cit <> i94res
    ) WHERE rn = 1
)
SELECT p.i94res, CAST(sum(p.n) AS BIGINT) AS arrivals,
       CAST(coalesce(sum(CASE WHEN p.i94cit IS NOT NULL AND p.i94cit <> p.i94res THEN p.n END), 0) AS BIGINT) AS other_citizenship,
       any_value(t.i94cit) AS top_citizenship, CAST(any_value(t.n) AS BIGINT) AS top_citizenship_arrivals
FROM pairs p LEFT JOIN top t ON p.i94res = t.i94res
GROUP BY p.i94res
