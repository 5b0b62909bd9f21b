SELECT ts, strftime(ts, '%Y%m%d')::INT AS date_id, hour(ts) * 60 + minute(ts) AS time_id,
    year(ts) AS year, quarter(ts) AS quarter, month(ts) AS month, isodow(ts) - 1 AS day_of_week,
    hour(ts) AS hour, minute(ts) AS minute, isodow(ts) > 5 AS is_weekend,
    CASE WHEN hour(ts) < 6 OR hour(ts) > 21 THEN 'Night' WHEN hour(ts) < 12 THEN 'Morning'
        WHEN hour(ts) < 18 THEN 'Afternoon' ELSE 'Evening' END AS day_period,
    hour(ts) IN (7, 8, 9, 17, 18, 19, 20) AS is_peak_hour
FROM (SELECT ts FROM energy_readings UNION SELECT ts FROM weather_hourly)
