WITH ids AS $member_ids
SELECT reading_id, coalesce(d.member_id, 0) AS date_id, coalesce(t.member_id, 0) AS time_id,
    coalesce(b.member_id, 0) AS bidding_zone_id, coalesce(z.member_id, 0) AS weather_zone_id,
    coalesce(g.member_id, 0) AS generation_type_id, data_type, quantity
FROM energy_readings
ASOF LEFT JOIN (FROM $yearly_member_ids WHERE dimension_name = 'bidding_zone') b
    ON zone_code = b.natural_key AND year(ts) >= b.data_year
LEFT JOIN ids d ON d.dimension_name = 'date' AND d.natural_key = strftime(ts, '%Y-%m-%d')
LEFT JOIN ids t ON t.dimension_name = 'time' AND t.natural_key = strftime(ts, '%H:%M')
LEFT JOIN ids z ON z.dimension_name = 'weather_zone' AND z.natural_key = zone_code
LEFT JOIN ids g ON g.dimension_name = 'generation_type'
    AND g.natural_key = coalesce(generation_type, if(data_type = 'generation', 'B20', NULL))
