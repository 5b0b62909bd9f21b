WITH loads AS (
    SELECT zone_code, date_trunc('hour', ts) AS hour_start, avg(quantity) AS load_mw
    FROM $current_readings WHERE data_type = 'actual_load' GROUP BY ALL
),
wind_and_solar AS (
    SELECT zone_code, hour_start, sum(amount) AS mw FROM $hourly_energy
    WHERE data_type = 'generation' AND generation_type IN ('B16', 'B18', 'B19') GROUP BY ALL
)
SELECT zone_code, hour_start, load_mw, coalesce(mw, 0) AS wind_solar_mw,
    load_mw - wind_solar_mw AS residual_mw,
    CASE WHEN lag(hour_start) OVER hours = hour_start - INTERVAL 1 HOUR
        THEN residual_mw - lag(residual_mw) OVER hours END AS ramp_mw,
    avg(residual_mw) OVER (hours RANGE INTERVAL 23 HOUR PRECEDING) AS residual_24h_avg
FROM loads LEFT JOIN wind_and_solar USING (zone_code, hour_start)
WINDOW hours AS (PARTITION BY zone_code ORDER BY hour_start)
