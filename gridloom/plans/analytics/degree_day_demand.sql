WITH loads AS (
    SELECT country_code, zone_code, ts::DATE AS load_date, avg(quantity) AS avg_load,
        max(quantity) AS peak_load
    FROM $current_loads GROUP BY ALL
),
degrees AS (
    SELECT country_code, obs_date AS load_date, avg(COLUMNS('degree_days'))
    FROM $current_degree_days GROUP BY ALL
)
SELECT *,
    sum(coalesce(heating_degree_days, 0)) OVER (
        PARTITION BY country_code, zone_code, year(load_date) - (month(load_date) < 7)::INT
        ORDER BY load_date) AS heating_to_date
FROM loads LEFT JOIN degrees USING (country_code, load_date)
