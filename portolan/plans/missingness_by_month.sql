-- Share of missing values per arrivals column within each monthly batch (NULL batch included).
SELECT i94mon, 'cicid' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((cicid IS NULL OR isnan(cicid))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'i94yr' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((i94yr IS NULL OR isnan(i94yr))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'i94mon' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((i94mon IS NULL OR isnan(i94mon))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'i94cit' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((i94cit IS NULL OR isnan(i94cit))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'i94res' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((i94res IS NULL OR isnan(i94res))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'i94port' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(i94port IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'arrdate' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((arrdate IS NULL OR isnan(arrdate))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'i94mode' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((i94mode IS NULL OR isnan(i94mode))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'i94addr' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(i94addr IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'depdate' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((depdate IS NULL OR isnan(depdate))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'i94bir' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((i94bir IS NULL OR isnan(i94bir))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'i94visa' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((i94visa IS NULL OR isnan(i94visa))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'count' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(("count" IS NULL OR isnan("count"))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'dtadfile' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(dtadfile IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'visapost' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(visapost IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'occup' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(occup IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'entdepa' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(entdepa IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'entdepd' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(entdepd IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'entdepu' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(entdepu IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'matflag' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(matflag IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'biryear' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((biryear IS NULL OR isnan(biryear))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'dtaddto' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(dtaddto IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'gender' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(gender IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'insnum' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(insnum IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'airline' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(airline IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'admnum' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if((admnum IS NULL OR isnan(admnum))) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'fltno' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(fltno IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
UNION ALL
SELECT i94mon, 'visatype' AS "column", CAST(count(*) AS BIGINT) AS rows, count_if(visatype IS NULL) / count(*) AS missing_share
FROM arrivals GROUP BY i94mon
