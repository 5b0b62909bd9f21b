WITH ids AS (
    SELECT unnest(['date_id', 'time_id', 'bidding_zone_id', 'weather_zone_id', 'generation_type_id',
            'weather_condition_id', 'socioeconomic_profile_id']) AS key_column,
        count(*) - unnest([count(nullif(date_id, 0)), count(nullif(time_id, 0)),
            count(nullif(bidding_zone_id, 0)), count(nullif(weather_zone_id, 0))]) AS missing
    FROM staged_facts
),
counts AS (
    SELECT key_column, missing, count(fact_id) AS orphans
    FROM ids LEFT JOIN $fact_orphans USING (key_column) GROUP BY ALL
)
SELECT 'orphan_' || key_column AS check_name, orphans AS before_count, 0 AS after_count FROM counts
UNION ALL SELECT 'missing_' || key_column, missing, missing + orphans FROM counts WHERE missing >= 0
UNION ALL SELECT 'extreme_temperature', count(*), 0 FROM staged_facts WHERE abs(temperature_avg) > 80
