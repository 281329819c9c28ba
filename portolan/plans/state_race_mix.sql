-- People per state code and race from cleaned demographics, with the race's share of the state.
WITH valid AS (
    SELECT * FROM city_demographics
    WHERE Male_Population IS NOT NULL AND Female_Population IS NOT NULL AND Number_of_Veterans IS NOT NULL
      AND Foreign_born IS NOT NULL AND Average_Household_Size IS NOT NULL AND NOT isnan(Average_Household_Size)
),
dem AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY City, State, State_Code, Race
                                     ORDER BY Median_Age NULLS LAST, Male_Population NULLS LAST,
                                              Female_Population NULLS LAST, Total_Population NULLS LAST,
                                              Number_of_Veterans NULLS LAST, Foreign_born NULLS LAST,
                                              Average_Household_Size NULLS LAST, Count NULLS LAST) AS rn
        FROM valid
    ) WHERE rn = 1
),
per_race AS (SELECT State_Code, Race, sum(Count) AS people FROM dem GROUP BY State_Code, Race)
SELECT State_Code AS state_code, Race, CAST(people AS BIGINT) AS people,
       people / sum(people) OVER (PARTITION BY State_Code) AS share
FROM per_race
