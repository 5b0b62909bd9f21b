WITH wind AS (
    SELECT *, max(quantity) OVER (PARTITION BY zone_code, generation_type) AS peak
    FROM $current_readings WHERE data_type = 'generation' AND generation_type IN ('B18', 'B19')
)
SELECT zone_code, generation_type, (floor(max_wind_speed / 5) * 5)::BIGINT AS wind_bin,
    count(*) AS readings, avg(quantity) AS avg_generation,
    if(max(peak) > 0, avg(quantity) / max(peak), NULL) AS avg_capacity_factor
FROM wind r
JOIN $country_weather w ON r.country_code = w.country_code AND date_trunc('hour', ts) = hour_start
WHERE max_wind_speed IS NOT NULL
GROUP BY ALL
