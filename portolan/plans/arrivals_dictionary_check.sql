-- Cleaned arrivals that break a rule of the data dictionary, with the columns at fault.
SELECT * FROM (
    SELECT *, concat_ws(', ',
           CASE WHEN cicid IS NULL OR isnan(cicid) THEN 'cicid' END,
           CASE WHEN NOT isnan(i94yr) AND (i94yr <> floor(i94yr) OR i94yr NOT BETWEEN 1000 AND 9999) THEN 'i94yr' END,
           CASE WHEN NOT isnan(i94mon) AND (i94mon NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)) THEN 'i94mon' END,
           CASE WHEN NOT isnan(i94cit) AND (i94cit <> floor(i94cit) OR i94cit NOT BETWEEN 100 AND 999) THEN 'i94cit' END,
           CASE WHEN NOT isnan(i94res) AND (i94res <> floor(i94res) OR i94res NOT BETWEEN 100 AND 999) THEN 'i94res' END,
           CASE WHEN NOT isnan(arrdate) AND (arrdate = 0 OR arrdate NOT BETWEEN -715509 AND 2936549) THEN 'arrdate' END,
           CASE WHEN NOT isnan(i94mode) AND (i94mode NOT IN (1, 2, 3, 9)) THEN 'i94mode' END,
           CASE WHEN NOT isnan(depdate) AND (depdate = 0 OR depdate NOT BETWEEN -715509 AND 2936549) THEN 'depdate' END,
           CASE WHEN NOT isnan(i94visa) AND (i94visa NOT IN (1, 2, 3)) THEN 'i94visa' END,
           CASE WHEN dtadfile IS NOT NULL AND (NOT regexp_full_match(dtadfile, '[0-9]{8}') OR try_strptime(dtadfile, '%Y%m%d') IS NULL) THEN 'dtadfile' END,
           CASE WHEN NOT isnan(biryear) AND (biryear <> floor(biryear) OR biryear NOT BETWEEN 1000 AND 9999) THEN 'biryear' END,
           CASE WHEN (dtaddto <> 'D/S' AND (NOT regexp_full_match(dtaddto, '[0-9]{8}') OR try_strptime(dtaddto, '%m%d%Y') IS NULL)) THEN 'dtaddto' END) AS faults
    FROM (
SELECT * EXCLUDE (occup, entdepu, insnum)
FROM arrivals
WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
      AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
      AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
      AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
      AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
    )
) WHERE faults <> ''
