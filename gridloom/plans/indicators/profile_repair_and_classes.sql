WITH p AS (
    SELECT * REPLACE (
        if(household_size > 10, NULL, household_size) AS household_size,
        if(service_sector > 100, NULL, service_sector) AS service_sector,
        if(industry_sector > 100, NULL, industry_sector) AS industry_sector)
    FROM $indicator_integration
)
SELECT country_code, data_year,
    coalesce(p.poverty_by_degree_of_urbanization, default_urban_poverty, 65)
        AS poverty_by_degree_of_urbanization,
    coalesce(p.service_sector, default_service, 68) AS service_sector,
    coalesce(p.industry_sector, default_industry, 30) AS industry_sector,
    coalesce(p.household_size, default_household, 2.5) AS household_size,
    coalesce(p.energy_poverty, CASE WHEN gdp_per_capita > 40000 THEN 3
        WHEN gdp_per_capita > 25000 THEN 8 WHEN gdp_per_capita > 15000 THEN 15
        WHEN gdp_per_capita <= 15000 THEN 25 END) AS energy_poverty,
    coalesce(p.primary_heating_type, heating_type, 'Natural Gas') AS primary_heating_type,
    5 - list_count([p.poverty_by_degree_of_urbanization, p.service_sector, p.industry_sector,
            p.household_size, length(p.primary_heating_type)])
        + (p.energy_poverty IS NULL AND gdp_per_capita IS NOT NULL)::INT AS filled_count,
    $profile_class AS profile_name
FROM p LEFT JOIN $first_zones USING (country_code)
