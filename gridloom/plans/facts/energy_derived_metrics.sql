WITH energy AS (
    SELECT *, sum(generation_amount) OVER (PARTITION BY zone_code, ts) AS total,
        max(generation_amount) OVER (PARTITION BY zone_code, generation_type) AS peak
    FROM $energy_rollup
)
SELECT * EXCLUDE (total, peak),
    CASE WHEN actual_consumption > 0
        THEN (forecasted_consumption - actual_consumption) / actual_consumption * 100
        END AS consumption_deviation,
    if(total > 0 AND generation_type IN ('B01', 'B09', 'B11', 'B12', 'B13', 'B15', 'B16', 'B18', 'B19'),
        generation_amount / total * 100, 0) AS renewable_percentage,
    if(peak > 0, generation_amount / peak, NULL) AS capacity_factor
FROM energy
