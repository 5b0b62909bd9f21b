WITH datasets AS (SELECT DISTINCT dataset_name FROM indicator_values WHERE dataset_name IS NOT NULL),
series AS (
    SELECT unnest((SELECT list(dataset_name) FROM datasets)) AS dataset_name, country_code
    FROM (SELECT DISTINCT country_code FROM indicator_values WHERE country_code IS NOT NULL)
),
grid AS (
    SELECT dataset_name, country_code,
        y || unnest(if(dataset_name = 'electricity_prices', ['-S1', '-S2'], [''])) AS time_period
    FROM (SELECT *, unnest(range(2020, 2025)) AS y FROM series)
)
SELECT dataset_name, country_code, time_period, value, value_id IS NULL AS is_skeleton
FROM grid LEFT JOIN $current_indicators USING (dataset_name, country_code, time_period)
