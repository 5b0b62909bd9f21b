WITH hours AS (
    SELECT response_id, subzone_code, ts, h.temperature_2m[i] AS temperature_avg,
        coalesce(h.relativehumidity_2m, h.relative_humidity_2m)[i] AS humidity,
        h.precipitation[i] AS precipitation,
        coalesce(h.windspeed_10m, h.wind_speed_10m)[i] AS wind_speed,
        coalesce(h.winddirection_10m, h.wind_direction_10m)[i] AS wind_direction,
        h.pressure_msl[i] AS air_pressure,
        coalesce(h.cloudcover, h.cloud_cover)[i] AS cloud_cover
    FROM $hourly_entries
)
SELECT response_id, subzone_code, country_code, ts, temperature_avg,
    min(temperature_avg) OVER same_day AS temperature_min,
    max(temperature_avg) OVER same_day AS temperature_max,
    humidity, precipitation, wind_speed, wind_direction, air_pressure, cloud_cover,
    (100 - cloud_cover) * 10 AS solar_radiation, $weather_condition AS weather_condition
FROM hours LEFT JOIN weather_sites USING (subzone_code)
WINDOW same_day AS (PARTITION BY response_id, ts::DATE)
