WITH labelled AS (
    SELECT coalesce(left(d.natural_key, 7), 'Unknown') AS m, coalesce(g.category, 'Unknown') AS c,
        coalesce(w.category, 'Unknown') AS s, generation_amount, temperature_avg, z.member_id
    FROM staged_facts
    LEFT JOIN dimension_keys d ON d.member_id = date_id AND d.dimension_name = 'date'
    LEFT JOIN dimension_keys g
        ON g.member_id = generation_type_id AND g.dimension_name = 'generation_type'
    LEFT JOIN dimension_keys w
        ON w.member_id = weather_condition_id AND w.dimension_name = 'weather_condition'
    LEFT JOIN dimension_keys z ON z.member_id = bidding_zone_id AND z.dimension_name = 'bidding_zone'
)
SELECT coalesce(m, 'ALL') AS month, coalesce(c, 'ALL') AS category, coalesce(s, 'ALL') AS severity,
    count(*) AS fact_rows, avg(generation_amount) AS avg_generation,
    avg(temperature_avg) FILTER (temperature_avg BETWEEN -80 AND 80) AS avg_temperature,
    count(DISTINCT member_id) AS zone_versions
FROM labelled GROUP BY CUBE (m, c, s)
