WITH labelled AS (
    SELECT *, $weather_condition AS weather_condition
    FROM weather_hourly WHERE created_at <= ts + INTERVAL 48 HOUR
),
marked AS (
    SELECT *, if(ts < lag(ts) OVER times + INTERVAL 150 MINUTE, 0, 1) AS opens
    FROM labelled WHERE weather_condition IN ('Snow', 'Rain', 'Windy')
    WINDOW times AS (PARTITION BY country_code, weather_condition ORDER BY ts)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY country_code, weather_condition ORDER BY ts) AS episode
    FROM marked
)
SELECT country_code, weather_condition, min(ts) AS start_ts, max(ts) AS end_ts,
    count(DISTINCT subzone_code) AS sites, max(precipitation) AS max_precipitation,
    max(wind_speed) AS max_wind_speed
FROM numbered GROUP BY country_code, weather_condition, episode
