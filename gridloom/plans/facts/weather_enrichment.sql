SELECT w.subzone_code, ts, w.country_code, temperature_avg,
    min(temperature_avg) OVER same_day AS temperature_min,
    max(temperature_avg) OVER same_day AS temperature_max,
    humidity, precipitation, wind_speed, wind_direction, air_pressure, cloud_cover,
    (100 - cloud_cover) * 10 AS solar_radiation, $weather_condition AS weather_condition,
    heating_degree_days, cooling_degree_days
FROM $current_weather w
LEFT JOIN $current_degree_days d ON w.subzone_code = d.subzone_code AND ts::DATE = obs_date
WINDOW same_day AS (PARTITION BY w.subzone_code, ts::DATE)
