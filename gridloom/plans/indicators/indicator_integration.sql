WITH cells AS (
    SELECT *, left(time_period, 4)::INT AS data_year,
        if(length(time_period) = 4, dataset_name, NULL) AS yearly
    FROM $current_indicators
),
grid AS (
    SELECT country_code, unnest((SELECT list(DISTINCT data_year) FROM cells)) AS data_year
    FROM (SELECT DISTINCT country_code FROM cells)
),
heated AS (
    SELECT country_code, coalesce(heating_type, 'Natural Gas') AS heating
    FROM cells LEFT JOIN $first_zones USING (country_code)
    WHERE dataset_name = 'heating_systems'
    QUALIFY time_period = max(time_period) OVER (PARTITION BY country_code) AND value IS NOT NULL
),
profiles AS (
    SELECT country_code, data_year,
        max(value) FILTER (yearly = 'population') AS population,
        max(value) FILTER (yearly = 'gdp_per_capita') AS gdp_per_capita,
        avg(value ORDER BY time_period) FILTER (dataset_name = 'electricity_prices')
            AS electricity_price_avg,
        max(value) FILTER (yearly = 'energy_intensity') AS energy_intensity,
        max(value) FILTER (yearly = 'unemployment_rate') AS unemployment_rate,
        max(value) FILTER (yearly = 'poverty_by_degree_of_urbanization')
            AS poverty_by_degree_of_urbanization,
        max(value) FILTER (yearly = 'service_sector') AS service_sector,
        max(value) FILTER (yearly = 'industry_sector') AS industry_sector,
        max(value) FILTER (yearly = 'household_size') AS household_size,
        max(value) FILTER (yearly = 'energy_poverty') AS energy_poverty,
        max(heating) AS primary_heating_type
    FROM grid LEFT JOIN cells USING (country_code, data_year) LEFT JOIN heated USING (country_code)
    GROUP BY ALL
)
SELECT *,
    list_count([population, gdp_per_capita, electricity_price_avg, energy_intensity,
        unemployment_rate, poverty_by_degree_of_urbanization, service_sector, industry_sector,
        household_size, energy_poverty, length(primary_heating_type)]) AS data_quality_score
FROM profiles
