-- The classified profiles without their ids, and the number of staged facts that belong to each.
WITH repaired AS (
    SELECT r.*, gdp_per_capita, unemployment_rate
    FROM $profile_repair_and_classes r JOIN $indicator_integration USING (country_code, data_year)
),
profiles AS (
    SELECT country_code, coalesce(data_year, 2024) AS data_year,
        coalesce(profile_name, 'Standard') AS profile_name,
        coalesce(gdp_per_capita, 0) AS avg_income_level, coalesce(unemployment_rate, 0) AS unemployment_rate,
        coalesce(poverty_by_degree_of_urbanization, default_urban_poverty, 65) AS urbanization_rate,
        coalesce(service_sector, default_service, 68) AS service_sector,
        coalesce(industry_sector, default_industry, 30) AS industry_sector,
        coalesce(energy_poverty, 0) AS energy_poverty,
        coalesce(household_size, default_household, 2) AS household_size,
        coalesce(primary_heating_type, heating_type, 'Natural Gas') AS primary_heating_type
    FROM $first_zones LEFT JOIN repaired USING (country_code)
),
facts AS (
    SELECT country_code, year(try_strptime(d.natural_key, '%Y-%m-%d')) AS fact_year
    FROM staged_facts
    JOIN dimension_keys z ON z.member_id = bidding_zone_id AND z.dimension_name = 'bidding_zone'
    JOIN dimension_keys d ON d.member_id = date_id AND d.dimension_name = 'date'
    JOIN bidding_zones ON zone_code = z.natural_key
),
uses AS (
    SELECT p.country_code, data_year, count(*) AS fact_rows
    FROM facts f ASOF JOIN profiles p ON f.country_code = p.country_code AND fact_year >= data_year
    GROUP BY ALL
)
SELECT profiles.*, coalesce(fact_rows, 0) AS fact_rows
FROM profiles LEFT JOIN uses USING (country_code, data_year)
