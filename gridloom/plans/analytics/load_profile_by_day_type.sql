WITH loads AS (
    SELECT zone_code, quantity, timezone(coalesce(timezone, 'UTC'), timezone('UTC', ts)) AS clock
    FROM $current_loads LEFT JOIN bidding_zones USING (zone_code)
)
SELECT zone_code,
    CASE WHEN strftime(clock, '%m-%d') IN ('01-01', '01-06', '05-01', '05-03', '05-08', '07-14',
            '08-15', '10-03', '11-01', '11-11', '12-25', '12-26') THEN 'holiday'
        WHEN isodow(clock) > 5 THEN 'weekend' ELSE 'workday' END AS day_type,
    hour(clock) AS local_hour, count(*) AS readings, avg(quantity) AS avg_load,
    median(quantity) AS median_load, max(quantity) AS max_load
FROM loads GROUP BY ALL
