-- Per state code from cleaned demographics: cities, population, foreign-born, veterans, weighted median age.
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
cities AS (
    SELECT State_Code, City, State, max(Total_Population) AS pop, max(Foreign_born) AS fb,
           max(Number_of_Veterans) AS vet,
           max(CASE WHEN NOT isnan(Median_Age) THEN Median_Age END) AS age
    FROM dem GROUP BY State_Code, City, State
)
SELECT State_Code AS state_code, CAST(count(*) AS BIGINT) AS cities, CAST(sum(pop) AS BIGINT) AS population,
       CAST(sum(fb) AS BIGINT) AS foreign_born, CAST(sum(vet) AS BIGINT) AS veterans,
       sum(fb) / sum(pop) AS foreign_share,
       sum(CASE WHEN age IS NOT NULL THEN age * pop END) / sum(CASE WHEN age IS NOT NULL THEN pop END) AS median_age
FROM cities GROUP BY State_Code
