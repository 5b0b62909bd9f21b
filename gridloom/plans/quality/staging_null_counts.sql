WITH filled AS (
    SELECT 'energy_readings' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM energy_readings
    UNION ALL BY NAME SELECT 'weather_hourly' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM weather_hourly
    UNION ALL BY NAME SELECT 'climate_daily' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM climate_daily
    UNION ALL BY NAME SELECT 'indicator_values' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM indicator_values
    UNION ALL BY NAME SELECT 'staged_facts' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM staged_facts
)
SELECT table_name, column_name, row_count, row_count - present AS null_count,
    if(row_count = 0, 0, null_count / row_count * 100) AS null_percentage,
    null_count = 0 AS is_complete
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
