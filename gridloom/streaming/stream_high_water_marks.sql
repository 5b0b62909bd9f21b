WITH marked AS (
    SELECT *, max(ts) OVER (PARTITION BY zone_code, data_type ORDER BY created_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mark
    FROM energy_readings
)
SELECT zone_code, data_type, count(*) AS readings, max(ts) AS high_water_mark,
    max(created_at) AS last_arrival, count(*) FILTER (ts <= mark) AS behind_mark,
    max(date_sub('minute', ts, mark)) FILTER (ts <= mark) AS max_minutes_behind
FROM marked GROUP BY ALL
