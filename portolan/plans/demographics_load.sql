-- Row count of the written demographics table: cleaned rows, one per city and race.
WITH valid AS (
    SELECT * FROM city_demographics
    WHERE Male_Population IS NOT NULL AND Female_Population IS NOT NULL AND Number_of_Veterans IS NOT NULL
      AND Foreign_born IS NOT NULL AND Average_Household_Size IS NOT NULL AND NOT isnan(Average_Household_Size)
),
n AS (SELECT count(*) AS c FROM (SELECT DISTINCT City, State, State_Code, Race FROM valid))
SELECT 'demographics' AS table_name, CAST(c AS BIGINT) AS row_count, c > 0 AS passed FROM n
