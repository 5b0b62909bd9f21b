WITH latest AS (
    SELECT subzone_code, ts, last(temperature_avg ORDER BY obs_id) AS t
    FROM weather_hourly WHERE created_at <= ts + INTERVAL 48 HOUR GROUP BY ALL
)
SELECT subzone_code, ts::DATE AS obs_date, count(*) AS observations, min(t) AS temperature_min,
    max(t) AS temperature_max, avg(t) AS temperature_mean,
    greatest(18 - avg(t), 0) AS heating_degree_days, greatest(avg(t) - 18, 0) AS cooling_degree_days
FROM latest WHERE t BETWEEN -80 AND 80 GROUP BY ALL
