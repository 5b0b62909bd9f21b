WITH means AS (
    SELECT country_code, ts, avg(quantity) FILTER (data_type = 'actual_load') AS load_avg,
        avg(quantity) FILTER (data_type = 'price') AS price_avg
    FROM energy_readings WHERE data_type IN ('actual_load', 'price') GROUP BY ALL
),
banded AS (
    SELECT w.* EXCLUDE (country_code), weather_key
    FROM $current_weather w JOIN $weather_band_lookup USING (obs_id)
)
SELECT subzone_code, ts, country_code, coalesce(weather_key, 1) AS weather_key, load_avg, price_avg,
    temperature_avg, humidity, precipitation, wind_speed, cloud_cover
FROM (SELECT country_code, ts FROM means UNION SELECT country_code, ts FROM weather_hourly)
JOIN weather_sites USING (country_code)
LEFT JOIN means USING (country_code, ts)
LEFT JOIN banded USING (subzone_code, ts)
