-- Every raw arrival's record number, raw offset and decoded arrival date.
SELECT cicid, arrdate AS arrdate_raw,
       CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0
                 AND arrdate BETWEEN -715509 AND 2936549
            THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrdate
FROM arrivals
