WITH hours AS (
    SELECT country_code, zone_code, generation_type, date_trunc('hour', ts) AS h, avg(quantity) AS mwh
    FROM $current_readings WHERE data_type = 'generation' GROUP BY ALL
),
categories AS (
    SELECT natural_key, last(category ORDER BY member_id) AS listed
    FROM dimension_keys WHERE dimension_name = 'generation_type' GROUP BY ALL
),
months AS (
    SELECT country_code, date_trunc('month', h)::DATE AS month_start,
        coalesce(listed, 'Unknown') AS category, sum(mwh) AS generation_mwh
    FROM hours LEFT JOIN categories ON natural_key = coalesce(generation_type, 'B20') GROUP BY ALL
),
shares AS (
    SELECT *, CASE WHEN sum(generation_mwh) OVER whole > 0
        THEN generation_mwh / sum(generation_mwh) OVER whole * 100 END AS share_percentage
    FROM months WINDOW whole AS (PARTITION BY country_code, month_start)
)
SELECT s.*, s.share_percentage - p.share_percentage AS share_change
FROM shares s
LEFT JOIN shares p ON p.country_code = s.country_code AND p.category = s.category
    AND p.month_start + INTERVAL 1 MONTH = s.month_start
