-- Rows in which each pair and triple of arrivals columns is missing together.
WITH numbered AS (SELECT row_number() OVER () AS row_id, * FROM arrivals),
flags AS (
    SELECT  1 AS i, 'cicid' AS name, row_id, cicid IS NULL OR isnan(cicid) AS missing FROM numbered
    UNION ALL
    SELECT  2 AS i, 'i94yr' AS name, row_id, i94yr IS NULL OR isnan(i94yr) AS missing FROM numbered
    UNION ALL
    SELECT  3 AS i, 'i94mon' AS name, row_id, i94mon IS NULL OR isnan(i94mon) AS missing FROM numbered
    UNION ALL
    SELECT  4 AS i, 'i94cit' AS name, row_id, i94cit IS NULL OR isnan(i94cit) AS missing FROM numbered
    UNION ALL
    SELECT  5 AS i, 'i94res' AS name, row_id, i94res IS NULL OR isnan(i94res) AS missing FROM numbered
    UNION ALL
    SELECT  6 AS i, 'i94port' AS name, row_id, i94port IS NULL AS missing FROM numbered
    UNION ALL
    SELECT  7 AS i, 'arrdate' AS name, row_id, arrdate IS NULL OR isnan(arrdate) AS missing FROM numbered
    UNION ALL
    SELECT  8 AS i, 'i94mode' AS name, row_id, i94mode IS NULL OR isnan(i94mode) AS missing FROM numbered
    UNION ALL
    SELECT  9 AS i, 'i94addr' AS name, row_id, i94addr IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 10 AS i, 'depdate' AS name, row_id, depdate IS NULL OR isnan(depdate) AS missing FROM numbered
    UNION ALL
    SELECT 11 AS i, 'i94bir' AS name, row_id, i94bir IS NULL OR isnan(i94bir) AS missing FROM numbered
    UNION ALL
    SELECT 12 AS i, 'i94visa' AS name, row_id, i94visa IS NULL OR isnan(i94visa) AS missing FROM numbered
    UNION ALL
    SELECT 13 AS i, 'count' AS name, row_id, count IS NULL OR isnan(count) AS missing FROM numbered
    UNION ALL
    SELECT 14 AS i, 'dtadfile' AS name, row_id, dtadfile IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 15 AS i, 'visapost' AS name, row_id, visapost IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 16 AS i, 'occup' AS name, row_id, occup IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 17 AS i, 'entdepa' AS name, row_id, entdepa IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 18 AS i, 'entdepd' AS name, row_id, entdepd IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 19 AS i, 'entdepu' AS name, row_id, entdepu IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 20 AS i, 'matflag' AS name, row_id, matflag IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 21 AS i, 'biryear' AS name, row_id, biryear IS NULL OR isnan(biryear) AS missing FROM numbered
    UNION ALL
    SELECT 22 AS i, 'dtaddto' AS name, row_id, dtaddto IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 23 AS i, 'gender' AS name, row_id, gender IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 24 AS i, 'insnum' AS name, row_id, insnum IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 25 AS i, 'airline' AS name, row_id, airline IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 26 AS i, 'admnum' AS name, row_id, admnum IS NULL OR isnan(admnum) AS missing FROM numbered
    UNION ALL
    SELECT 27 AS i, 'fltno' AS name, row_id, fltno IS NULL AS missing FROM numbered
    UNION ALL
    SELECT 28 AS i, 'visatype' AS name, row_id, visatype IS NULL AS missing FROM numbered
),
names AS (SELECT DISTINCT i, name FROM flags),
gone AS (SELECT row_id, i FROM flags WHERE missing),
sets AS (
    SELECT a.i AS a, b.i AS b, NULL AS c FROM names a JOIN names b ON a.i < b.i
    UNION ALL
    SELECT a.i, b.i, c.i FROM names a JOIN names b ON a.i < b.i JOIN names c ON b.i < c.i
),
counts AS (
    SELECT a.i AS a, b.i AS b, NULL AS c, count(*) AS n
    FROM gone a JOIN gone b ON a.row_id = b.row_id AND a.i < b.i GROUP BY 1, 2
    UNION ALL
    SELECT a.i, b.i, c.i, count(*)
    FROM gone a JOIN gone b ON a.row_id = b.row_id AND a.i < b.i JOIN gone c ON a.row_id = c.row_id AND b.i < c.i
    GROUP BY 1, 2, 3
)
SELECT x.name AS column_1, y.name AS column_2, z.name AS column_3, coalesce(n, 0) AS missing_together,
       coalesce(n, 0) / (SELECT nullif(count(*), 0) FROM arrivals) AS share
FROM sets
JOIN names x ON x.i = sets.a
JOIN names y ON y.i = sets.b
LEFT JOIN names z ON z.i = sets.c
LEFT JOIN counts ON counts.a = sets.a AND counts.b = sets.b AND counts.c IS NOT DISTINCT FROM sets.c
