-- Per admission class: arrivals, those with a permitted-stay date, late departures and no departure yet.
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
),
dated AS (
    SELECT visatype,
           CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS permitted,
           CASE WHEN depdate IS NOT NULL AND NOT isnan(depdate) AND depdate <> 0 AND depdate BETWEEN -715509 AND 2936549
                THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departed
    FROM cleaned
)
SELECT visatype, CAST(count(*) AS BIGINT) AS arrivals,
       CAST(count(permitted) AS BIGINT) AS with_limit,
       CAST(sum(CASE WHEN permitted IS NOT NULL AND departed > permitted THEN 1 ELSE 0 END) AS BIGINT) AS departed_late,
       CAST(sum(CASE WHEN permitted IS NOT NULL AND departed IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_departure,
       CASE WHEN count(permitted) = 0 THEN NULL
            ELSE sum(CASE WHEN permitted IS NOT NULL AND departed > permitted THEN 1 ELSE 0 END) / count(permitted) END AS late_share
FROM dated GROUP BY visatype
