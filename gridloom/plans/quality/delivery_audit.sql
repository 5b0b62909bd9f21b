WITH compared AS (
    SELECT *, row_number() OVER copies = 1 AS is_first, lag(quantity) OVER copies AS earlier,
        (epoch_us(created_at) - epoch_us(ts)) / 3600e6 AS delay
    FROM energy_readings
    WINDOW copies AS (PARTITION BY zone_code, data_type, generation_type, ts ORDER BY reading_id)
)
SELECT zone_code, data_type, count(*) AS deliveries, count(*) FILTER (is_first) AS reading_keys,
    count(*) FILTER (NOT is_first AND quantity IS NOT DISTINCT FROM earlier) AS repeats,
    count(*) FILTER (NOT is_first AND quantity IS DISTINCT FROM earlier) AS revisions,
    max(abs(quantity - earlier)) FILTER (quantity <> earlier) AS max_revision,
    count(*) FILTER (is_first AND delay > 24) AS late_keys,
    avg(delay) FILTER (is_first) AS avg_delay_hours
FROM compared GROUP BY ALL
