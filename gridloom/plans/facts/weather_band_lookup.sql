WITH profiles AS (
    SELECT obs_id, subzone_code, ts, temperature_avg AS t, humidity AS h, precipitation AS p,
        wind_speed AS w,
        h BETWEEN 0 AND 30 AND p BETWEEN 0 AND 0.1 AND w BETWEEN 0 AND 5 AS a,
        h BETWEEN 30 AND 70 AND p BETWEEN 0.1 AND 2 AND w BETWEEN 5 AND 15 AS b,
        h BETWEEN 70 AND 100 AND p BETWEEN 2 AND 10 AND w BETWEEN 15 AND 30 AS c,
        h BETWEEN 0 AND 30 AND p BETWEEN 0 AND 0.1 AND w BETWEEN 5 AND 15 AS d,
        h BETWEEN 70 AND 100 AND p BETWEEN 10 AND 100 AND w BETWEEN 30 AND 100 AS e
    FROM weather_hourly
),
bands AS (
    SELECT *, [
        t BETWEEN -50 AND 0 AND a,
        t BETWEEN 0 AND 10 AND d, t BETWEEN 0 AND 10 AND b, t BETWEEN 0 AND 10 AND c,
        t BETWEEN 10 AND 20 AND a, t BETWEEN 10 AND 20 AND b, t BETWEEN 10 AND 20 AND c,
        t BETWEEN 20 AND 30 AND a, t BETWEEN 20 AND 30 AND b, t BETWEEN 20 AND 30 AND c,
        t BETWEEN 30 AND 50 AND a, t BETWEEN 30 AND 50 AND b, t BETWEEN 30 AND 50 AND e] AS fits
    FROM profiles
)
SELECT obs_id, subzone_code, ts, coalesce(list_position(fits, true), 1) AS weather_key,
    len([fit FOR fit IN fits IF fit]) AS matching_bands
FROM bands
