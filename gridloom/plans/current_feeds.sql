-- The last delivery per zone, feed and time whatever its generation type, unless it is null.
SELECT * FROM energy_readings
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY zone_code, data_type, ts)
    AND quantity IS NOT NULL
