SELECT l.country_code, date_trunc('month', ts)::DATE AS month_start,
    row_number() OVER (PARTITION BY l.country_code, month_start ORDER BY quantity DESC, ts, zone_code)
        AS peak_rank,
    zone_code, ts, quantity AS load_mw, temperature_avg
FROM $current_loads l
LEFT JOIN $country_weather w ON l.country_code = w.country_code AND date_trunc('hour', ts) = hour_start
QUALIFY peak_rank <= 10
