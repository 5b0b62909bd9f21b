WITH sections AS (
    SELECT response_id, subzone_code,
        json_transform(if(json_valid(body), body, '{}') -> 'daily', '{
            "time": ["VARCHAR"], "temperature_2m_max": ["DOUBLE"],
            "temperature_2m_min": ["DOUBLE"], "temperature_2m_mean": ["DOUBLE"]}') AS d
    FROM weather_responses
)
SELECT response_id, subzone_code, subzone_name, country_code,
    try_strptime(d.time[i], '%Y-%m-%d')::DATE AS obs_date,
    d.temperature_2m_max[i] AS temperature_max, d.temperature_2m_min[i] AS temperature_min,
    d.temperature_2m_mean[i] AS temperature_mean,
    if(temperature_mean > 18, 0, 18 - temperature_mean) AS heating_degree_days,
    if(temperature_mean < 18, 0, temperature_mean - 18) AS cooling_degree_days
FROM (SELECT *, generate_subscripts(d.time, 1) AS i FROM sections)
LEFT JOIN weather_sites USING (subzone_code)
WHERE obs_date IS NOT NULL
