WITH cells AS (
    SELECT country_code || '_' || time_period AS business_key, extracted_at::DATE AS day, *
    FROM indicator_values
    WHERE dataset_name IN ('population', 'gdp_per_capita', 'unemployment_rate', 'energy_poverty')
        AND country_code IS NOT NULL AND regexp_full_match(time_period, '[0-9]{4}')
),
seen AS (
    SELECT r.business_key, r.day AS valid_from, dataset_name, arg_max(coalesce(value, 0), value_id) AS v
    FROM (SELECT DISTINCT business_key, day FROM cells) r
    JOIN cells c ON c.business_key = r.business_key AND c.day <= r.day
    GROUP BY ALL
),
states AS (
    SELECT business_key, valid_from,
        [sum(if(dataset_name = 'population', v, 0)), sum(if(dataset_name = 'gdp_per_capita', v, 0)),
            sum(if(dataset_name = 'unemployment_rate', v, 0)),
            sum(if(dataset_name = 'energy_poverty', v, 0))] AS state
    FROM seen GROUP BY ALL
),
versions AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY business_key ORDER BY valid_from)
)
SELECT business_key, valid_from, lead(valid_from, 1, DATE '9999-12-31') OVER runs AS valid_to,
    if(lead(valid_from) OVER runs IS NULL, 'Yes', 'No') AS is_current,
    if(row_number() OVER runs = 1, 'INSERT', 'UPDATE') AS change_type, state[1] AS population,
    state[2] AS gdp_per_capita, state[3] AS unemployment_rate, state[4] AS energy_poverty
FROM versions
WINDOW runs AS (PARTITION BY business_key ORDER BY valid_from)
