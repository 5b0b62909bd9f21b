SELECT 'energy_readings' AS table_name, country_code, data_type, generation_type,
    count(*) AS row_count, count(quantity) AS rows_with_value, count(DISTINCT zone_code) AS sources,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM energy_readings GROUP BY ALL
UNION ALL
SELECT 'weather_hourly', country_code, NULL, NULL, count(*), count(temperature_avg),
    count(DISTINCT subzone_code), min(ts), max(ts)
FROM weather_hourly GROUP BY country_code
UNION ALL
SELECT 'climate_daily', country_code, NULL, NULL, count(*), count(temperature_mean),
    count(DISTINCT subzone_code), min(obs_date), max(obs_date)
FROM climate_daily GROUP BY country_code
