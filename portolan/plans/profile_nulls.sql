-- Missing values (NULL, or NaN in a floating column) per column of every raw table.
SELECT 'arrivals' AS table_name, 'cicid' AS "column", CAST(count_if((cicid IS NULL OR isnan(cicid))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((cicid IS NULL OR isnan(cicid))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94yr' AS "column", CAST(count_if((i94yr IS NULL OR isnan(i94yr))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((i94yr IS NULL OR isnan(i94yr))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mon' AS "column", CAST(count_if((i94mon IS NULL OR isnan(i94mon))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((i94mon IS NULL OR isnan(i94mon))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94cit' AS "column", CAST(count_if((i94cit IS NULL OR isnan(i94cit))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((i94cit IS NULL OR isnan(i94cit))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94res' AS "column", CAST(count_if((i94res IS NULL OR isnan(i94res))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((i94res IS NULL OR isnan(i94res))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94port' AS "column", CAST(count_if(i94port IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(i94port IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'arrdate' AS "column", CAST(count_if((arrdate IS NULL OR isnan(arrdate))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((arrdate IS NULL OR isnan(arrdate))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94mode' AS "column", CAST(count_if((i94mode IS NULL OR isnan(i94mode))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((i94mode IS NULL OR isnan(i94mode))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94addr' AS "column", CAST(count_if(i94addr IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(i94addr IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'depdate' AS "column", CAST(count_if((depdate IS NULL OR isnan(depdate))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((depdate IS NULL OR isnan(depdate))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94bir' AS "column", CAST(count_if((i94bir IS NULL OR isnan(i94bir))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((i94bir IS NULL OR isnan(i94bir))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'i94visa' AS "column", CAST(count_if((i94visa IS NULL OR isnan(i94visa))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((i94visa IS NULL OR isnan(i94visa))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'count' AS "column", CAST(count_if(("count" IS NULL OR isnan("count"))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(("count" IS NULL OR isnan("count"))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtadfile' AS "column", CAST(count_if(dtadfile IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(dtadfile IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visapost' AS "column", CAST(count_if(visapost IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(visapost IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'occup' AS "column", CAST(count_if(occup IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(occup IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepa' AS "column", CAST(count_if(entdepa IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(entdepa IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepd' AS "column", CAST(count_if(entdepd IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(entdepd IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'entdepu' AS "column", CAST(count_if(entdepu IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(entdepu IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'matflag' AS "column", CAST(count_if(matflag IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(matflag IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'biryear' AS "column", CAST(count_if((biryear IS NULL OR isnan(biryear))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((biryear IS NULL OR isnan(biryear))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'dtaddto' AS "column", CAST(count_if(dtaddto IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(dtaddto IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'gender' AS "column", CAST(count_if(gender IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(gender IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'insnum' AS "column", CAST(count_if(insnum IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(insnum IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'airline' AS "column", CAST(count_if(airline IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(airline IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'admnum' AS "column", CAST(count_if((admnum IS NULL OR isnan(admnum))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((admnum IS NULL OR isnan(admnum))) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'fltno' AS "column", CAST(count_if(fltno IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(fltno IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'arrivals' AS table_name, 'visatype' AS "column", CAST(count_if(visatype IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(visatype IS NULL) / count(*) AS share FROM arrivals
UNION ALL
SELECT 'city_temperatures' AS table_name, 'dt' AS "column", CAST(count_if(dt IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(dt IS NULL) / count(*) AS share FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'AverageTemperature' AS "column", CAST(count_if((AverageTemperature IS NULL OR isnan(AverageTemperature))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((AverageTemperature IS NULL OR isnan(AverageTemperature))) / count(*) AS share FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'AverageTemperatureUncertainty' AS "column", CAST(count_if((AverageTemperatureUncertainty IS NULL OR isnan(AverageTemperatureUncertainty))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((AverageTemperatureUncertainty IS NULL OR isnan(AverageTemperatureUncertainty))) / count(*) AS share FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'City' AS "column", CAST(count_if(City IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(City IS NULL) / count(*) AS share FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'Country' AS "column", CAST(count_if(Country IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(Country IS NULL) / count(*) AS share FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'Latitude' AS "column", CAST(count_if(Latitude IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(Latitude IS NULL) / count(*) AS share FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'Longitude' AS "column", CAST(count_if(Longitude IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(Longitude IS NULL) / count(*) AS share FROM city_temperatures
UNION ALL
SELECT 'city_demographics' AS table_name, 'City' AS "column", CAST(count_if(City IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(City IS NULL) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'State' AS "column", CAST(count_if(State IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(State IS NULL) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'Median_Age' AS "column", CAST(count_if((Median_Age IS NULL OR isnan(Median_Age))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((Median_Age IS NULL OR isnan(Median_Age))) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'Male_Population' AS "column", CAST(count_if(Male_Population IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(Male_Population IS NULL) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'Female_Population' AS "column", CAST(count_if(Female_Population IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(Female_Population IS NULL) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'Total_Population' AS "column", CAST(count_if(Total_Population IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(Total_Population IS NULL) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'Number_of_Veterans' AS "column", CAST(count_if(Number_of_Veterans IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(Number_of_Veterans IS NULL) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'Foreign_born' AS "column", CAST(count_if(Foreign_born IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(Foreign_born IS NULL) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'Average_Household_Size' AS "column", CAST(count_if((Average_Household_Size IS NULL OR isnan(Average_Household_Size))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((Average_Household_Size IS NULL OR isnan(Average_Household_Size))) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'State_Code' AS "column", CAST(count_if(State_Code IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(State_Code IS NULL) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'Race' AS "column", CAST(count_if(Race IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(Race IS NULL) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'Count' AS "column", CAST(count_if(Count IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(Count IS NULL) / count(*) AS share FROM city_demographics
UNION ALL
SELECT 'airport_codes' AS table_name, 'ident' AS "column", CAST(count_if(ident IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(ident IS NULL) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'type' AS "column", CAST(count_if(type IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(type IS NULL) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'name' AS "column", CAST(count_if(name IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(name IS NULL) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'elevation_ft' AS "column", CAST(count_if((elevation_ft IS NULL OR isnan(elevation_ft))) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if((elevation_ft IS NULL OR isnan(elevation_ft))) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'continent' AS "column", CAST(count_if(continent IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(continent IS NULL) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_country' AS "column", CAST(count_if(iso_country IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(iso_country IS NULL) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iso_region' AS "column", CAST(count_if(iso_region IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(iso_region IS NULL) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'municipality' AS "column", CAST(count_if(municipality IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(municipality IS NULL) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'gps_code' AS "column", CAST(count_if(gps_code IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(gps_code IS NULL) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'iata_code' AS "column", CAST(count_if(iata_code IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(iata_code IS NULL) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'local_code' AS "column", CAST(count_if(local_code IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(local_code IS NULL) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'airport_codes' AS table_name, 'coordinates' AS "column", CAST(count_if(coordinates IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(coordinates IS NULL) / count(*) AS share FROM airport_codes
UNION ALL
SELECT 'residence_codes' AS table_name, 'code' AS "column", CAST(count_if(code IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(code IS NULL) / count(*) AS share FROM residence_codes
UNION ALL
SELECT 'residence_codes' AS table_name, 'Name' AS "column", CAST(count_if(Name IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS rows, count_if(Name IS NULL) / count(*) AS share FROM residence_codes
