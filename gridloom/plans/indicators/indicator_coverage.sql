WITH scoped AS (
    SELECT country_code AS scope, * FROM indicator_values WHERE country_code IS NOT NULL
    UNION ALL SELECT NULL, * FROM indicator_values
),
grid AS (
    SELECT scope, unnest(['population', 'gdp_per_capita', 'electricity_prices', 'energy_intensity',
        'unemployment_rate', 'poverty_by_degree_of_urbanization', 'service_sector',
        'industry_sector', 'household_size', 'energy_poverty', 'heating_systems']) AS dataset_name
    FROM (SELECT scope FROM scoped UNION SELECT NULL)
),
graded AS (
    SELECT g.scope, g.dataset_name, count(value_id) AS total_records, count(value) AS valid_records,
        if(total_records = 0, 0, valid_records / total_records * 100) AS coverage,
        CASE WHEN total_records = 0 THEN 'EMPTY' WHEN coverage >= 50 THEN 'GOOD'
            WHEN coverage > 0 THEN 'POOR' ELSE 'NO_DATA' END AS status
    FROM grid g
    LEFT JOIN scoped v ON g.scope IS NOT DISTINCT FROM v.scope AND g.dataset_name = v.dataset_name
    GROUP BY 1, 2
)
SELECT scope AS country_code, dataset_name, total_records, valid_records, coverage, status,
    CASE WHEN part >= 0.8 THEN 'EXCELLENT' WHEN part >= 0.6 THEN 'GOOD' WHEN part >= 0.4 THEN 'FAIR'
        ELSE 'POOR' END AS overall_status
FROM (SELECT *, avg((status IN ('GOOD', 'POOR'))::INT) OVER (PARTITION BY scope) AS part FROM graded)
