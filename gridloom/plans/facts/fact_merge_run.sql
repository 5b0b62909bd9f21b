WITH readings AS (
    SELECT zone_code, z.country_code, data_type, generation_type, ts, quantity
    FROM energy_readings JOIN bidding_zones z USING (zone_code)
    QUALIFY reading_id = min(reading_id)
        OVER (PARTITION BY zone_code, data_type, ts, if(data_type = 'generation', generation_type, ''))
),
temperatures AS (
    SELECT s.country_code, date_trunc('hour', ts) AS hour_start, temperature_avg
    FROM weather_hourly
    JOIN (SELECT country_code, min(subzone_code) AS subzone_code FROM weather_sites GROUP BY ALL) s
        USING (subzone_code)
    QUALIFY obs_id = min(obs_id) OVER (PARTITION BY subzone_code, hour_start)
),
unpriced AS (
    SELECT zone_code, ts, temperature_avg,
        max(quantity) FILTER (data_type = 'actual_load') AS actual_consumption,
        max(quantity) FILTER (data_type = 'forecast') AS forecasted_consumption
    FROM readings r
    LEFT JOIN temperatures t ON r.country_code = t.country_code AND date_trunc('hour', ts) = hour_start
    WHERE data_type IN ('actual_load', 'forecast')
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT zone_code, ts, generation_type, quantity AS generation_amount FROM readings
    WHERE data_type = 'generation' AND generation_type IN (
        SELECT natural_key FROM dimension_keys WHERE dimension_name = 'generation_type')
)
SELECT zone_code, ts, u.generation_type, strftime(ts, '%Y%m%d')::INT AS date_id,
    hour(ts) * 60 + minute(ts) AS time_id, actual_consumption, forecasted_consumption,
    temperature_avg, generation_amount, quantity AS electricity_price
FROM unpriced u FULL JOIN (FROM readings WHERE data_type = 'price') USING (zone_code, ts)
