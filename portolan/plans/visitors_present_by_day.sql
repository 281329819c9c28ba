-- Every stay is spread over its days and the days are counted.
WITH dated AS (
    SELECT CASE WHEN arrdate <> 0 AND arrdate BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS a,
           CASE WHEN depdate <> 0 AND depdate BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS d
    FROM arrivals
),
used AS (SELECT a, d FROM dated WHERE d >= a OR (a IS NOT NULL AND d IS NULL)),
days AS (
    SELECT CAST(unnest(generate_series(min(a), max(greatest(a, coalesce(d, a))), INTERVAL 1 DAY)) AS DATE) AS day FROM used
),
covered AS (
    SELECT CAST(day AS DATE) AS day, count(*) AS n
    FROM (SELECT unnest(generate_series(a, d, INTERVAL 1 DAY)) AS day FROM used WHERE d IS NOT NULL)
    GROUP BY 1
),
opened AS (SELECT a, count(*) AS n FROM used WHERE d IS NULL GROUP BY 1)
SELECT days.day, coalesce(covered.n, 0) AS present,
       CAST(sum(coalesce(opened.n, 0)) OVER (ORDER BY days.day) AS BIGINT) AS open_stays
FROM days LEFT JOIN covered USING (day) LEFT JOIN opened ON opened.a = days.day
