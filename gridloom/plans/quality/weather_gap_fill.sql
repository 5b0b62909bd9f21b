WITH hours AS (
    SELECT subzone_code, date_trunc('hour', ts) AS h, last(temperature_avg ORDER BY obs_id) AS t
    FROM weather_hourly GROUP BY ALL
),
usable AS (FROM hours WHERE t BETWEEN -80 AND 80),
spine AS (
    SELECT subzone_code, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_start
    FROM hours GROUP BY subzone_code
)
SELECT s.subzone_code, hour_start,
    CASE WHEN a.h = b.h THEN a.t WHEN date_diff('hour', a.h, b.h) <= 12
        THEN a.t + (b.t - a.t) * date_diff('hour', a.h, hour_start) / date_diff('hour', a.h, b.h)
        END AS temperature_avg,
    CASE WHEN a.h = b.h THEN 'observed' WHEN temperature_avg IS NULL THEN 'missing'
        ELSE 'interpolated' END AS method
FROM spine s
ASOF LEFT JOIN usable a ON s.subzone_code = a.subzone_code AND hour_start >= a.h
ASOF LEFT JOIN usable b ON s.subzone_code = b.subzone_code AND hour_start <= b.h
