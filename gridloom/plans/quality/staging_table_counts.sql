SELECT 'market_documents' AS table_name, true AS is_present, count(*) AS row_count FROM market_documents
UNION ALL SELECT 'weather_responses', true, count(*) FROM weather_responses
UNION ALL SELECT 'indicator_cubes', true, count(*) FROM indicator_cubes
UNION ALL SELECT 'energy_readings', true, count(*) FROM energy_readings
UNION ALL SELECT 'weather_hourly', true, count(*) FROM weather_hourly
UNION ALL SELECT 'climate_daily', true, count(*) FROM climate_daily
UNION ALL SELECT 'indicator_values', true, count(*) FROM indicator_values
UNION ALL SELECT 'staged_facts', true, count(*) FROM staged_facts
UNION ALL SELECT 'process_events', true, count(*) FROM process_events
UNION ALL SELECT 'bidding_zones', true, count(*) FROM bidding_zones
UNION ALL SELECT 'weather_sites', true, count(*) FROM weather_sites
UNION ALL SELECT 'dimension_keys', true, count(*) FROM dimension_keys
