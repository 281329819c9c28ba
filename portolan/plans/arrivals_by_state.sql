-- Cleaned arrivals per destination state beside population and foreign-born of its listed cities.
WITH cleaned AS (
    SELECT * EXCLUDE (occup, entdepu, insnum)
    FROM arrivals
    WHERE NOT (cicid IS NULL AND i94yr IS NULL AND i94mon IS NULL AND i94cit IS NULL AND i94res IS NULL
          AND i94port IS NULL AND arrdate IS NULL AND i94mode IS NULL AND i94addr IS NULL AND depdate IS NULL
          AND i94bir IS NULL AND i94visa IS NULL AND count IS NULL AND dtadfile IS NULL AND visapost IS NULL
          AND entdepa IS NULL AND entdepd IS NULL AND matflag IS NULL AND biryear IS NULL AND dtaddto IS NULL
          AND gender IS NULL AND airline IS NULL AND admnum IS NULL AND fltno IS NULL AND visatype IS NULL)
),
dem AS (
    SELECT * FROM city_demographics
    WHERE Male_Population IS NOT NULL AND Female_Population IS NOT NULL AND Number_of_Veterans IS NOT NULL
      AND Foreign_born IS NOT NULL AND Average_Household_Size IS NOT NULL AND NOT isnan(Average_Household_Size)
),
cities AS (
    SELECT State_Code, City, State, max(Total_Population) AS pop, max(Foreign_born) AS fb
    FROM dem GROUP BY State_Code, City, State
),
states AS (
    SELECT State_Code, CAST(sum(pop) AS BIGINT) AS population, CAST(sum(fb) AS BIGINT) AS foreign_born
    FROM cities GROUP BY State_Code
),
arr AS (SELECT i94addr, count(*) AS arrivals FROM cleaned GROUP BY i94addr)
SELECT a.i94addr AS state_code, CAST(a.arrivals AS BIGINT) AS arrivals, s.population, s.foreign_born
FROM arr a LEFT JOIN states s ON a.i94addr = s.State_Code
