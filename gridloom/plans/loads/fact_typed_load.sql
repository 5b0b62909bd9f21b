-- Going through text rounds a number as it is written, not as it is stored in binary.
WITH typed AS (
    SELECT fact_id, coalesce(COLUMNS('(date|time|zone|type|condition|profile)_id'), 0),
        try_cast(COLUMNS('consumption|amount')::VARCHAR AS DECIMAL(18, 2)),
        NULL::DECIMAL(5, 2) AS capacity_factor,
        try_cast(COLUMNS('temperature_avg|humidity')::VARCHAR AS DECIMAL(5, 2)),
        try_cast(precipitation::VARCHAR AS DECIMAL(8, 2)) AS precipitation,
        try_cast(wind_speed::VARCHAR AS DECIMAL(5, 2)) AS wind_speed, wind_direction,
        try_cast(cloud_cover::VARCHAR AS DECIMAL(5, 2)) AS cloud_cover,
        NULL::DECIMAL(8, 2) AS solar_radiation,
        try_cast(air_pressure::VARCHAR AS DECIMAL(8, 2)) AS air_pressure
    FROM staged_facts
)
SELECT t.* FROM typed t JOIN staged_facts s USING (fact_id)
WHERE list_count([t.actual_consumption, t.forecasted_consumption, t.generation_amount,
        t.temperature_avg, t.humidity, t.precipitation, t.wind_speed, t.cloud_cover, t.air_pressure])
    = list_count([s.actual_consumption, s.forecasted_consumption, s.generation_amount,
        s.temperature_avg, s.humidity, s.precipitation, s.wind_speed, s.cloud_cover, s.air_pressure])
