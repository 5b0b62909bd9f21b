-- The last delivered observation per site and time.
SELECT * FROM weather_hourly QUALIFY obs_id = max(obs_id) OVER (PARTITION BY subzone_code, ts)
