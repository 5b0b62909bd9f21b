SELECT key_column, key_value, count(*) AS fact_rows, min(fact_id) AS first_fact_id,
    dimension_name AS found_in
FROM $fact_orphans LEFT JOIN dimension_keys ON member_id = key_value
GROUP BY ALL
