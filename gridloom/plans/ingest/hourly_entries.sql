-- One row per response and readable hourly time, with the response's arrays and its position in them.
WITH sections AS (
    SELECT response_id, subzone_code,
        json_transform(if(json_valid(body), body, '{}') -> 'hourly', '{
            "time": ["VARCHAR"], "temperature_2m": ["DOUBLE"], "precipitation": ["DOUBLE"],
            "relativehumidity_2m": ["DOUBLE"], "relative_humidity_2m": ["DOUBLE"],
            "windspeed_10m": ["DOUBLE"], "wind_speed_10m": ["DOUBLE"],
            "winddirection_10m": ["INTEGER"], "wind_direction_10m": ["INTEGER"],
            "cloudcover": ["DOUBLE"], "cloud_cover": ["DOUBLE"],
            "pressure_msl": ["DOUBLE"], "shortwave_radiation": ["DOUBLE"]}') AS h
    FROM weather_responses
)
SELECT *, try_strptime(h.time[i], ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']) AS ts
FROM (SELECT *, generate_subscripts(h.time, 1) AS i FROM sections)
WHERE ts IS NOT NULL
