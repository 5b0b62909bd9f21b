WITH RECURSIVE curves AS (
    SELECT date_trunc('month', ts)::DATE AS month_start, zone_code, ts::DATE AS day,
        list((ts, quantity) ORDER BY ts) AS curve
    FROM $current_feeds WHERE data_type = 'price' GROUP BY ALL
),
spokes AS (
    SELECT DISTINCT month_start, zone_code AS a, min(zone_code) OVER (PARTITION BY curve) AS b
    FROM curves WHERE len(curve) >= 24
),
links AS (FROM spokes UNION SELECT month_start, b, a FROM spokes),
reached (month_start, zone_code, origin) AS (
    SELECT month_start, zone_code, zone_code FROM curves
    UNION
    SELECT r.month_start, b, origin FROM reached r
    JOIN links l ON l.month_start = r.month_start AND a = zone_code AND origin < b
)
SELECT month_start, zone_code, min(origin) AS group_zone,
    count(*) OVER (PARTITION BY month_start, group_zone) AS group_size
FROM reached GROUP BY month_start, zone_code
