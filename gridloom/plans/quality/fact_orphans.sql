-- One row per fact and id column that holds an orphan.
SELECT fact_id, key_column, key_value
FROM (UNPIVOT staged_facts ON COLUMNS('(date|time|zone|type|condition|profile)_id')
    INTO NAME key_column VALUE key_value)
ANTI JOIN dimension_keys ON member_id = key_value AND dimension_name || '_id' = key_column
WHERE key_value <> 0
