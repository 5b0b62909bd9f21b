-- The last extraction of every cell with a dataset, a country and a year or half-year.
SELECT * FROM indicator_values
WHERE dataset_name IS NOT NULL AND country_code IS NOT NULL
    AND regexp_full_match(time_period, '[0-9]{4}(-S[12])?')
QUALIFY value_id = max(value_id) OVER (PARTITION BY dataset_name, country_code, time_period)
