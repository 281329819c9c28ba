-- Row counts of the written fact, calendar and country tables, each passing when non-empty.
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dt, City, Country
                                     ORDER BY AverageTemperature, AverageTemperatureUncertainty NULLS LAST,
                                              Latitude NULLS LAST, Longitude NULLS LAST) AS rn
        FROM city_temperatures
        WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)
    ) WHERE rn = 1
),
valid_dem AS (
    SELECT * FROM city_demographics
    WHERE Male_Population IS NOT NULL AND Female_Population IS NOT NULL AND Number_of_Veterans IS NOT NULL
      AND Foreign_born IS NOT NULL AND Average_Household_Size IS NOT NULL AND NOT isnan(Average_Household_Size)
),
fact AS (SELECT i94res AS country_residence_code, i94addr AS state_code, visatype, CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate <> 0 AND arrdate BETWEEN -715509 AND 2936549
          THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrdate FROM cleaned),
calendar AS (SELECT DISTINCT arrdate FROM fact),
means AS (SELECT Country, avg(AverageTemperature) AS average_temperature FROM kept GROUP BY Country),
country AS (
    SELECT DISTINCT c.country_code, r.Name AS country_name, m.average_temperature
    FROM (SELECT DISTINCT country_residence_code AS country_code FROM fact) c
    LEFT JOIN residence_codes r ON c.country_code = CAST(r.code AS DOUBLE)
    LEFT JOIN means m ON r.Name = m.Country
),
demographics AS (SELECT DISTINCT City, State, State_Code AS state_code, Race FROM valid_dem),
visa AS (SELECT DISTINCT visatype FROM fact),
air_traffic AS (SELECT DISTINCT gps_code, local_code FROM airport_codes),
counts AS (
    SELECT 'immigration_fact' AS table_name, (SELECT count(*) FROM fact) AS row_count
    UNION ALL SELECT 'immigration_calendar', (SELECT count(*) FROM calendar)
    UNION ALL SELECT 'country', (SELECT count(*) FROM country)
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, row_count > 0 AS passed FROM counts
