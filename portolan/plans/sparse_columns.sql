-- Arrivals columns at least 80% missing.
SELECT * FROM (
SELECT 'cicid' AS "column", count_if((cicid IS NULL OR isnan(cicid))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'i94yr' AS "column", count_if((i94yr IS NULL OR isnan(i94yr))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'i94mon' AS "column", count_if((i94mon IS NULL OR isnan(i94mon))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'i94cit' AS "column", count_if((i94cit IS NULL OR isnan(i94cit))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'i94res' AS "column", count_if((i94res IS NULL OR isnan(i94res))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'i94port' AS "column", count_if(i94port IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'arrdate' AS "column", count_if((arrdate IS NULL OR isnan(arrdate))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'i94mode' AS "column", count_if((i94mode IS NULL OR isnan(i94mode))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'i94addr' AS "column", count_if(i94addr IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'depdate' AS "column", count_if((depdate IS NULL OR isnan(depdate))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'i94bir' AS "column", count_if((i94bir IS NULL OR isnan(i94bir))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'i94visa' AS "column", count_if((i94visa IS NULL OR isnan(i94visa))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'count' AS "column", count_if(("count" IS NULL OR isnan("count"))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'dtadfile' AS "column", count_if(dtadfile IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'visapost' AS "column", count_if(visapost IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'occup' AS "column", count_if(occup IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'entdepa' AS "column", count_if(entdepa IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'entdepd' AS "column", count_if(entdepd IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'entdepu' AS "column", count_if(entdepu IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'matflag' AS "column", count_if(matflag IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'biryear' AS "column", count_if((biryear IS NULL OR isnan(biryear))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'dtaddto' AS "column", count_if(dtaddto IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'gender' AS "column", count_if(gender IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'insnum' AS "column", count_if(insnum IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'airline' AS "column", count_if(airline IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'admnum' AS "column", count_if((admnum IS NULL OR isnan(admnum))) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'fltno' AS "column", count_if(fltno IS NULL) / count(*) AS missing_share FROM arrivals
UNION ALL
SELECT 'visatype' AS "column", count_if(visatype IS NULL) / count(*) AS missing_share FROM arrivals
) WHERE missing_share >= 0.8
