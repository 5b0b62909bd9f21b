WITH generation AS (
    SELECT zone_code, ts, generation_type, last(quantity ORDER BY reading_id) AS generation_amount
    FROM energy_readings WHERE data_type = 'generation' GROUP BY ALL
),
prices AS (
    SELECT zone_code, ts, last(quantity ORDER BY reading_id) AS electricity_price
    FROM energy_readings WHERE data_type = 'price' GROUP BY ALL
)
SELECT zone_code, ts, generation_type, generation_amount, electricity_price
FROM generation FULL JOIN prices USING (zone_code, ts)
