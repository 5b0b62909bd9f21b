SELECT zone_code, data_type, generation_type, ts, reading_id, country_code, quantity, created_at
FROM energy_readings
QUALIFY reading_id = min(reading_id) OVER (PARTITION BY zone_code, data_type, generation_type, ts)
