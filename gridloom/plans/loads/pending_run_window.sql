WITH last_dates AS (
    SELECT z.natural_key AS zone_code,
        max(try_strptime(d.natural_key, '%Y-%m-%d'))::DATE AS last_fact_date
    FROM staged_facts
    JOIN dimension_keys z ON z.member_id = bidding_zone_id AND z.dimension_name = 'bidding_zone'
    JOIN dimension_keys d ON d.member_id = date_id AND d.dimension_name = 'date'
    GROUP BY ALL
),
windows AS (
    SELECT *, coalesce(last_fact_date, DATE '2024-06-01') AS start_date, DATE '2024-07-01' AS end_date
    FROM energy_readings LEFT JOIN last_dates USING (zone_code)
)
SELECT zone_code, last_fact_date, start_date, end_date,
    count(*) FILTER (ts::DATE BETWEEN start_date AND end_date) AS pending_readings
FROM windows GROUP BY ALL
