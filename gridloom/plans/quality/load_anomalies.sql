SELECT zone_code, ts, quantity AS load_mw, count(*) OVER week AS history_count,
    avg(quantity) OVER week AS history_mean, stddev_samp(quantity) OVER week AS history_stddev,
    (quantity - history_mean) / history_stddev AS z_score
FROM $current_loads
WINDOW week AS (PARTITION BY zone_code ORDER BY ts
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY history_count >= 24 AND min(quantity) OVER week < max(quantity) OVER week AND abs(z_score) > 4
