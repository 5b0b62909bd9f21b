WITH readings AS (FROM $current_readings WHERE data_type IN ('actual_load', 'forecast', 'generation')),
moments AS (
    SELECT ts, country_code, zone_code,
        sum(quantity) FILTER (data_type = 'actual_load') AS actual_consumption,
        sum(quantity) FILTER (data_type = 'forecast') AS forecasted_consumption
    FROM readings GROUP BY ALL
),
generated AS (
    SELECT ts, country_code, zone_code, coalesce(generation_type, 'B20') AS generation_type,
        sum(quantity) AS generation_amount
    FROM readings WHERE data_type = 'generation' GROUP BY ALL
)
SELECT ts, country_code, zone_code, generation_type, actual_consumption, forecasted_consumption,
    generation_amount
FROM moments LEFT JOIN generated USING (ts, country_code, zone_code)
