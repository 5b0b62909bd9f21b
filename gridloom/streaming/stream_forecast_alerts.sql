WITH timely AS (
    FROM energy_readings WHERE created_at BETWEEN ts - INTERVAL 48 HOUR AND ts + INTERVAL 48 HOUR
)
SELECT a.reading_id AS actual_id, f.reading_id AS forecast_id, zone_code, ts,
    a.quantity AS actual_load, f.quantity AS forecasted_load,
    (f.quantity - a.quantity) / a.quantity * 100 AS deviation
FROM timely a JOIN timely f USING (zone_code, ts)
WHERE a.data_type = 'actual_load' AND f.data_type = 'forecast' AND a.quantity > 0
    AND round(abs(deviation), 6) > 5
