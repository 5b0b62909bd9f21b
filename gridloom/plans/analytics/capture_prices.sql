WITH hours AS (
    SELECT zone_code, date_trunc('hour', ts) AS hour_start, avg(quantity) AS price
    FROM $current_readings WHERE data_type = 'price' GROUP BY ALL
),
prices AS (
    SELECT *, date_trunc('month', hour_start)::DATE AS month_start,
        avg(price) OVER (PARTITION BY zone_code, month_start) AS mean_price
    FROM hours
)
SELECT zone_code, generation_type, month_start, sum(amount) AS generation_mwh,
    sum(amount * price) AS revenue,
    if(generation_mwh > 0, revenue / generation_mwh, NULL) AS capture_price,
    max(mean_price) AS base_price, if(base_price > 0, capture_price / base_price, NULL) AS capture_rate
FROM $hourly_energy JOIN prices USING (zone_code, hour_start)
WHERE data_type = 'generation'
GROUP BY 1, 2, 3
