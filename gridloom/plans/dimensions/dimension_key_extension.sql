WITH offered (dimension_name, natural_key) AS (
    SELECT 'date', strftime(ts, '%Y-%m-%d') FROM energy_readings
    UNION SELECT 'time', strftime(ts, '%H:%M') FROM energy_readings
    UNION SELECT 'bidding_zone', zone_code FROM energy_readings
    UNION SELECT 'generation_type', generation_type FROM energy_readings
    WHERE generation_type IS NOT NULL
),
known AS (
    SELECT dimension_name, member_id, natural_key, data_year, 'existing' AS origin FROM dimension_keys
    UNION ALL
    SELECT dimension_name,
        (SELECT coalesce(max(member_id), 0) FROM dimension_keys)
            + row_number() OVER (ORDER BY dimension_name, natural_key),
        natural_key, NULL, 'new'
    FROM (FROM offered EXCEPT SELECT dimension_name, natural_key FROM dimension_keys)
)
SELECT * FROM known
UNION ALL
SELECT dimension_name, 0, 'UNKNOWN', NULL, 'unknown' FROM known
GROUP BY dimension_name HAVING NOT bool_or(member_id = 0)
