-- Demographics rows with all five required counts present, one per (City, State, State_Code, Race).
WITH valid AS (
    SELECT * FROM city_demographics
    WHERE Male_Population IS NOT NULL AND Female_Population IS NOT NULL AND Number_of_Veterans IS NOT NULL
      AND Foreign_born IS NOT NULL AND Average_Household_Size IS NOT NULL AND NOT isnan(Average_Household_Size)
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY City, State, State_Code, Race
                                 ORDER BY Median_Age NULLS LAST, Male_Population NULLS LAST,
                                          Female_Population NULLS LAST, Total_Population NULLS LAST,
                                          Number_of_Veterans NULLS LAST, Foreign_born NULLS LAST,
                                          Average_Household_Size NULLS LAST, Count NULLS LAST) AS rn
    FROM valid
) WHERE rn = 1
