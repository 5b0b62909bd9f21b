SELECT reading_id, zone_code, r.country_code, data_type, generation_type, ts, quantity,
    coalesce(weather_rows, 0) AS weather_rows, temperature_avg, wind_speed, cloud_cover, precipitation
FROM $current_readings r
LEFT JOIN $country_weather w ON r.country_code = w.country_code AND date_trunc('hour', ts) = hour_start
