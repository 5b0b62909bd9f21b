WITH zones AS (
    SELECT zone_code, short_code AS listed, count(*) AS readings,
        CASE WHEN listed IS NOT NULL THEN 'lookup'
            WHEN regexp_matches(zone_code, '^10Y[A-Za-z]{2}.*-') THEN 'pattern'
            ELSE 'unchanged' END AS method
    FROM energy_readings LEFT JOIN bidding_zones USING (zone_code)
    GROUP BY zone_code, short_code
)
SELECT zone_code, if(method = 'pattern', zone_code[4:5], coalesce(listed, zone_code)) AS short_code,
    method, readings, count(*) OVER (PARTITION BY short_code) AS zones_sharing
FROM zones
