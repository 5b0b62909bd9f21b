-- The weather of each country and hour.
SELECT country_code, date_trunc('hour', ts) AS hour_start, count(*) AS weather_rows,
    avg(temperature_avg) FILTER (temperature_avg BETWEEN -80 AND 80) AS temperature_avg,
    avg(wind_speed) AS wind_speed, max(wind_speed) AS max_wind_speed,
    avg(cloud_cover) AS cloud_cover, avg(precipitation) AS precipitation
FROM $current_weather
GROUP BY ALL
