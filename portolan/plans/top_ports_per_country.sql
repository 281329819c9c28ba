-- Each residence code's three busiest ports, ties to the smaller port text.
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
),
counts AS (
    SELECT i94res, i94port, count(*) AS arrivals FROM cleaned
    WHERE i94res IS NOT NULL AND i94port IS NOT NULL GROUP BY i94res, i94port
)
SELECT i94res, rank, i94port, arrivals FROM (
    SELECT i94res, CAST(row_number() OVER (PARTITION BY i94res ORDER BY arrivals DESC, i94port) AS INTEGER) AS rank,
           i94port, CAST(arrivals AS BIGINT) AS arrivals
    FROM counts
) WHERE rank <= 3
