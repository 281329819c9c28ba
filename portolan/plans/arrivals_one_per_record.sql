-- One row per record number: rows sharing it and the survivor's departure fields.
SELECT cicid, rows, depdate, entdepd FROM (
    SELECT cicid, count(*) OVER (PARTITION BY cicid) AS rows, depdate, entdepd,
           row_number() OVER (PARTITION BY cicid
               ORDER BY i94yr NULLS LAST, i94mon NULLS LAST, i94cit NULLS LAST, i94res NULLS LAST,
                        i94port NULLS LAST, arrdate NULLS LAST, i94mode NULLS LAST, i94addr NULLS LAST,
                        depdate NULLS LAST, i94bir NULLS LAST, i94visa NULLS LAST, count NULLS LAST,
                        dtadfile NULLS LAST, visapost NULLS LAST, occup NULLS LAST, entdepa NULLS LAST,
                        entdepd NULLS LAST, entdepu NULLS LAST, matflag NULLS LAST, biryear NULLS LAST,
                        dtaddto NULLS LAST, gender NULLS LAST, insnum NULLS LAST, airline NULLS LAST,
                        admnum NULLS LAST, fltno NULLS LAST, visatype NULLS LAST) AS rn
    FROM arrivals
) WHERE rn = 1
