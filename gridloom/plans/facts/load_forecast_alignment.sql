WITH latest AS (
    FROM energy_readings QUALIFY reading_id = max(reading_id) OVER (PARTITION BY zone_code, data_type, ts)
)
SELECT zone_code, ts, a.quantity AS actual_load, f.quantity AS forecasted_load,
    CASE WHEN a.reading_id IS NULL THEN 'forecast_only' WHEN f.reading_id IS NULL THEN 'actual_only'
        ELSE 'both' END AS sides
FROM (FROM latest WHERE data_type = 'actual_load') a
FULL JOIN (FROM latest WHERE data_type = 'forecast') f USING (zone_code, ts)
