-- The zone dimension without its row hash.
SELECT concat_ws('_', zone_code, data_year) AS business_key, zone_code, zone_name, country_code,
    timezone, data_year, coalesce(population, 0) AS population,
    coalesce(gdp_per_capita, 0) AS gdp_per_capita, coalesce(energy_intensity, 0) AS energy_intensity,
    coalesce(electricity_price_avg, 0) AS electricity_price_avg,
    make_date(coalesce(data_year + 1, 2020), 1, 1) AS valid_from,
    make_date(coalesce(lead(data_year) OVER years, 9999), 12, 31) AS valid_to,
    if(lead(data_year) OVER years IS NULL, 'Yes', 'No') AS is_current
FROM bidding_zones LEFT JOIN $indicator_integration USING (country_code)
WINDOW years AS (PARTITION BY zone_code ORDER BY data_year)
