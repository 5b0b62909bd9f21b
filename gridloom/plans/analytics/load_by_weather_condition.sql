WITH first_sites AS (
    FROM $weather_enrichment
    QUALIFY subzone_code = min(subzone_code) OVER (PARTITION BY country_code, ts)
)
SELECT l.zone_code, coalesce(weather_condition, 'Unknown') AS weather_condition,
    count(*) AS readings, avg(l.quantity) AS avg_load,
    avg(abs(f.quantity - l.quantity) / l.quantity * 100) FILTER (l.quantity > 0) AS mape
FROM $current_loads l
LEFT JOIN $current_feeds f ON f.data_type = 'forecast' AND f.zone_code = l.zone_code AND f.ts = l.ts
LEFT JOIN first_sites w ON w.country_code = l.country_code AND w.ts = date_trunc('hour', l.ts)
GROUP BY ALL
