-- Rows before, after and removed by each cleaning step.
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
steps AS (
    SELECT 'clean_arrivals' AS step, (SELECT count(*) FROM arrivals) AS b, (SELECT count(*) FROM cleaned) AS a
    UNION ALL SELECT 'clean_temperatures', (SELECT count(*) FROM city_temperatures), (SELECT count(*) FROM kept)
    UNION ALL SELECT 'clean_demographics', (SELECT count(*) FROM city_demographics),
                     (SELECT count(*) FROM (SELECT DISTINCT City, State, State_Code, Race FROM valid_dem))
    UNION ALL SELECT 'clean_airports', (SELECT count(*) FROM airport_codes),
                     (SELECT count(*) FROM (SELECT DISTINCT gps_code, local_code FROM airport_codes))
    UNION ALL SELECT 'clean_airports_wide_key', (SELECT count(*) FROM airport_codes),
                     (SELECT count(*) FROM (SELECT DISTINCT gps_code, local_code, name, iso_country FROM airport_codes))
)
SELECT step, CAST(b AS BIGINT) AS rows_before, CAST(a AS BIGINT) AS rows_after, CAST(b - a AS BIGINT) AS rows_removed
FROM steps
