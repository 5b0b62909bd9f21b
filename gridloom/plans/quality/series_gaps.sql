WITH steps AS (
    SELECT zone_code, data_type, generation_type,
        lag(ts) OVER (PARTITION BY zone_code, data_type, generation_type ORDER BY ts) AS last_before,
        ts AS first_after, (epoch_us(ts) - epoch_us(last_before)) / 60e6 AS minutes
    FROM (SELECT DISTINCT zone_code, data_type, generation_type, ts FROM energy_readings
        WHERE quantity IS NOT NULL)
    QUALIFY last_before IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY zone_code, data_type, generation_type, floor(minutes)) AS n
    FROM steps
)
SELECT zone_code, data_type, generation_type, last_before, first_after,
    greatest(1, floor(first_value(minutes) OVER by_frequency))::BIGINT AS step_minutes,
    ceil(minutes / step_minutes)::BIGINT - 1 AS missing_points
FROM counted
WINDOW by_frequency AS (PARTITION BY zone_code, data_type, generation_type ORDER BY n DESC, minutes)
QUALIFY minutes > step_minutes
