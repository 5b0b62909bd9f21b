WITH offered AS (SELECT *, if(created_at < '2024-01-01', 1, 2) AS load_no FROM energy_readings),
marks AS (SELECT zone_code, data_type, max(ts) AS mark FROM offered WHERE load_no = 1 GROUP BY ALL)
SELECT zone_code, data_type, generation_type, ts, reading_id, quantity, load_no
FROM offered LEFT JOIN marks USING (zone_code, data_type)
WHERE load_no = 1 OR (ts >= '2023-01-01' AND coalesce(ts > mark, true))
QUALIFY reading_id = min(reading_id) OVER (PARTITION BY zone_code, data_type, generation_type, ts)
