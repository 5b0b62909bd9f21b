WITH ids AS $member_ids,
yearly AS $yearly_member_ids,
facts AS (
    SELECT ts, e.country_code, zone_code, generation_type, subzone_code,
        d.member_id AS date_id, t.member_id AS time_id, b.member_id AS bidding_zone_id,
        z.member_id AS weather_zone_id, g.member_id AS generation_type_id,
        c.member_id AS weather_condition_id, s.member_id AS socioeconomic_profile_id,
        actual_consumption, forecasted_consumption, consumption_deviation, generation_amount,
        capacity_factor, renewable_percentage,
        actual_consumption / population AS per_capita_consumption,
        temperature_avg, temperature_min, temperature_max, humidity, precipitation, wind_speed,
        wind_direction, cloud_cover, solar_radiation, air_pressure, heating_degree_days,
        cooling_degree_days
    FROM $energy_derived_metrics e
    LEFT JOIN $weather_enrichment USING (country_code, ts)
    ASOF LEFT JOIN $populations p ON e.country_code = p.country_code AND year(ts) >= population_year
    ASOF LEFT JOIN (FROM yearly WHERE dimension_name = 'bidding_zone') b
        ON zone_code = b.natural_key AND year(ts) >= b.data_year
    ASOF LEFT JOIN (FROM yearly WHERE dimension_name = 'socioeconomic_profile') s
        ON zone_code = s.natural_key AND year(ts) >= s.data_year
    LEFT JOIN ids d ON d.dimension_name = 'date' AND d.natural_key = strftime(ts, '%Y-%m-%d')
    LEFT JOIN ids t ON t.dimension_name = 'time' AND t.natural_key = strftime(ts, '%H:%M')
    LEFT JOIN ids z ON z.dimension_name = 'weather_zone' AND z.natural_key = zone_code
    LEFT JOIN ids g ON g.dimension_name = 'generation_type' AND g.natural_key = generation_type
    LEFT JOIN ids c ON c.dimension_name = 'weather_condition' AND c.natural_key = weather_condition
)
SELECT ts, country_code, zone_code, generation_type, subzone_code,
    coalesce(COLUMNS(* EXCLUDE (ts, country_code, zone_code, generation_type, subzone_code)), 0)
FROM facts
