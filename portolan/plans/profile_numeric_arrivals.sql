-- Count, mean, sample deviation, extremes and interpolated quartiles of each numeric arrivals column.
WITH long AS (
    SELECT 'cicid' AS "column", CASE WHEN NOT isnan(cicid) THEN cicid END AS v FROM arrivals
    UNION ALL
    SELECT 'i94yr' AS "column", CASE WHEN NOT isnan(i94yr) THEN i94yr END AS v FROM arrivals
    UNION ALL
    SELECT 'i94mon' AS "column", CASE WHEN NOT isnan(i94mon) THEN i94mon END AS v FROM arrivals
    UNION ALL
    SELECT 'i94cit' AS "column", CASE WHEN NOT isnan(i94cit) THEN i94cit END AS v FROM arrivals
    UNION ALL
    SELECT 'i94res' AS "column", CASE WHEN NOT isnan(i94res) THEN i94res END AS v FROM arrivals
    UNION ALL
    SELECT 'arrdate' AS "column", CASE WHEN NOT isnan(arrdate) THEN arrdate END AS v FROM arrivals
    UNION ALL
    SELECT 'i94mode' AS "column", CASE WHEN NOT isnan(i94mode) THEN i94mode END AS v FROM arrivals
    UNION ALL
    SELECT 'depdate' AS "column", CASE WHEN NOT isnan(depdate) THEN depdate END AS v FROM arrivals
    UNION ALL
    SELECT 'i94bir' AS "column", CASE WHEN NOT isnan(i94bir) THEN i94bir END AS v FROM arrivals
    UNION ALL
    SELECT 'i94visa' AS "column", CASE WHEN NOT isnan(i94visa) THEN i94visa END AS v FROM arrivals
    UNION ALL
    SELECT 'count' AS "column", CASE WHEN NOT isnan("count") THEN "count" END AS v FROM arrivals
    UNION ALL
    SELECT 'biryear' AS "column", CASE WHEN NOT isnan(biryear) THEN biryear END AS v FROM arrivals
    UNION ALL
    SELECT 'admnum' AS "column", CASE WHEN NOT isnan(admnum) THEN admnum END AS v FROM arrivals
)
SELECT "column", CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY "column"
