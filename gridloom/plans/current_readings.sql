-- The last delivery of every reading, unless its quantity is null.
SELECT * FROM energy_readings
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY zone_code, data_type, generation_type, ts)
    AND quantity IS NOT NULL
