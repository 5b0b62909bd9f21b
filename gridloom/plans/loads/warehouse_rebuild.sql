WITH dimensions (name) AS (
    VALUES ('date'), ('time'), ('bidding_zone'), ('weather_zone'), ('generation_type'),
        ('weather_condition'), ('socioeconomic_profile')
),
feeds (name) AS (VALUES ('actual_load'), ('generation'), ('forecast'))
SELECT 'dim_' || name AS table_name, count(member_id) AS staged_rows,
    count(*) FILTER (member_id <> 0) + 1 AS loaded_rows, 1 AS unknown_rows
FROM dimensions LEFT JOIN dimension_keys ON name = dimension_name GROUP BY name
UNION ALL SELECT 'src_' || name, count(reading_id), count(reading_id), 0
FROM feeds LEFT JOIN energy_readings ON name = data_type GROUP BY name
UNION ALL SELECT 'src_weather', count(*), count(*), 0 FROM weather_hourly
UNION ALL SELECT 'src_climate', count(*), count(*), 0 FROM climate_daily
UNION ALL SELECT 'src_indicators', count(*), count(*), 0 FROM indicator_values
UNION ALL SELECT 'fact_energy_weather', count(*), count(*),
    count(*) - count(*) FILTER (0 NOT IN (date_id, time_id, bidding_zone_id, weather_zone_id,
        generation_type_id, weather_condition_id, socioeconomic_profile_id))
FROM staged_facts
