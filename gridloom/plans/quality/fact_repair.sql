WITH f AS (
    SELECT * REPLACE (coalesce(orphans, []) AS orphans) FROM staged_facts
    LEFT JOIN (SELECT fact_id, list(key_column) AS orphans FROM $fact_orphans GROUP BY ALL)
        USING (fact_id)
)
SELECT fact_id,
    if('date_id' IN orphans, 0, coalesce(date_id, 0)) AS date_id,
    if('time_id' IN orphans, 0, coalesce(time_id, 0)) AS time_id,
    if('bidding_zone_id' IN orphans, 0, coalesce(bidding_zone_id, 0)) AS bidding_zone_id,
    if('weather_zone_id' IN orphans, 0, coalesce(weather_zone_id, 0)) AS weather_zone_id,
    if('generation_type_id' IN orphans, 0, generation_type_id) AS generation_type_id,
    if('weather_condition_id' IN orphans, 0, weather_condition_id) AS weather_condition_id,
    if('socioeconomic_profile_id' IN orphans, 0, socioeconomic_profile_id)
        AS socioeconomic_profile_id,
    if(abs(temperature_avg) > 80, NULL, temperature_avg) AS temperature_avg,
    len(orphans) + 4 - list_count([f.date_id, f.time_id, f.bidding_zone_id, f.weather_zone_id])
        + if(abs(f.temperature_avg) > 80, 1, 0) AS repairs
FROM f
