-- Arrivals and distinct travellers for every combination of month, country, state and visa category.
WITH fact AS (
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
)
SELECT cicid AS immigrant_id, i94yr, i94mon, i94cit, i94res AS country_residence_code, i94port,
       CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0
                 AND arrdate BETWEEN -715509 AND 2936549
            THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrdate,
       i94mode, i94addr AS state_code, depdate, i94bir, i94visa, count, dtadfile, visapost, entdepa,
       entdepd, matflag, biryear, dtaddto, gender, airline, admnum, fltno, visatype
FROM cleaned
),
dated AS (SELECT *, year(arrdate) AS y, month(arrdate) AS m, {'y': year(arrdate), 'm': month(arrdate)} AS ym FROM fact),
grouped AS (
    SELECT ym, country_residence_code, state_code, i94visa,
           grouping(ym) AS no_month, grouping(country_residence_code) AS no_country,
           grouping(state_code) AS no_state, grouping(i94visa) AS no_visa,
           count(*) AS arrivals, count(DISTINCT CASE WHEN NOT isnan(admnum) THEN admnum END) AS travellers
    FROM dated GROUP BY CUBE (ym, country_residence_code, state_code, i94visa)
)
SELECT coalesce(nullif(concat_ws(', ', CASE WHEN no_month = 0 THEN 'month' END, CASE WHEN no_country = 0 THEN 'country' END,
                                 CASE WHEN no_state = 0 THEN 'state' END, CASE WHEN no_visa = 0 THEN 'visa' END), ''), 'total') AS level,
       ym.y AS arrival_year, ym.m AS arrival_month, country_residence_code, state_code, i94visa, arrivals, travellers
FROM grouped
