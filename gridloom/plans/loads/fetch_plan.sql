WITH feeds AS (
    SELECT zone_code, unnest(['actual_load', 'generation', 'price']) AS data_type,
        TIMESTAMP '2024-08-01' AS run_time
    FROM (SELECT zone_code FROM energy_readings UNION SELECT zone_code FROM bidding_zones)
),
marks AS (
    SELECT zone_code, data_type, run_time, max(ts) AS high_water_mark
    FROM feeds LEFT JOIN energy_readings USING (zone_code, data_type) GROUP BY ALL
),
spans AS (
    SELECT *, range(greatest(coalesce(high_water_mark + INTERVAL 1 HOUR, TIMESTAMP '2020-01-01'),
        run_time - INTERVAL 365 DAY), run_time, INTERVAL 30 DAY) AS starts
    FROM marks
)
SELECT zone_code, data_type, batch_no, high_water_mark, starts[batch_no] AS batch_start,
    coalesce(starts[batch_no + 1], run_time) AS batch_end
FROM (SELECT *, generate_subscripts(starts, 1) AS batch_no FROM spans)
