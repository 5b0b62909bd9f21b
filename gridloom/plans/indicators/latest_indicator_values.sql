SELECT dataset_name, country_code, time_period, value, country_name, value_id,
    count(*) OVER series AS periods
FROM $current_indicators
WINDOW series AS (PARTITION BY dataset_name, country_code)
QUALIFY time_period = max(time_period) OVER series
