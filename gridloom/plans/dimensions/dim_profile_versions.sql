SELECT country_code || '_' || data_year AS business_key, country_code, zone_code, data_year,
    coalesce(population, 0) AS population, coalesce(gdp_per_capita, 0) AS avg_income_level,
    coalesce(unemployment_rate, 0) AS unemployment_rate,
    coalesce(poverty_by_degree_of_urbanization, 0) AS urbanization_rate,
    coalesce(service_sector, 0) AS service_sector, coalesce(industry_sector, 0) AS industry_sector,
    coalesce(energy_poverty, 0) AS energy_poverty, coalesce(household_size, 0) AS household_size,
    30::DOUBLE AS residential_percentage, 25::DOUBLE AS commercial_percentage,
    45::DOUBLE AS industrial_percentage,
    coalesce(nullif(primary_heating_type, ''), 'Natural Gas') AS primary_heating_type,
    make_date(data_year + 1, 1, 1) AS valid_from,
    make_date(coalesce(lead(data_year) OVER years, 9999), 12, 31) AS valid_to,
    if(lead(data_year) OVER years IS NULL, 'Yes', 'No') AS is_current
FROM $indicator_integration
JOIN (SELECT country_code, max(zone_code) AS zone_code FROM bidding_zones GROUP BY ALL)
    USING (country_code)
WINDOW years AS (PARTITION BY country_code ORDER BY data_year)
