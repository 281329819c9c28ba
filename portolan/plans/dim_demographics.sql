-- Cleaned city-by-race demographics with snake-case names and a dense id by (City, State, state_code, Race).
WITH valid AS (
    SELECT * FROM city_demographics
    WHERE Male_Population IS NOT NULL AND Female_Population IS NOT NULL AND Number_of_Veterans IS NOT NULL
      AND Foreign_born IS NOT NULL AND Average_Household_Size IS NOT NULL AND NOT isnan(Average_Household_Size)
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY City, State, State_Code, Race
                                     ORDER BY Median_Age NULLS LAST, Male_Population NULLS LAST,
                                              Female_Population NULLS LAST, Total_Population NULLS LAST,
                                              Number_of_Veterans NULLS LAST, Foreign_born NULLS LAST,
                                              Average_Household_Size NULLS LAST, Count NULLS LAST) AS rn
        FROM valid
    ) WHERE rn = 1
)
SELECT City, State, Median_Age AS median_age, Male_Population AS male_population,
       Female_Population AS female_population, Total_Population AS total_population,
       Number_of_Veterans AS num_of_veterans, Foreign_born AS foreign_born,
       Average_Household_Size AS avg_household_size, State_Code AS state_code, Race, Count,
       CAST(row_number() OVER (ORDER BY City, State, State_Code, Race) - 1 AS BIGINT) AS id
FROM kept
