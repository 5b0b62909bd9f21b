-- The degree days of the last delivered mean temperature per site and date.
SELECT subzone_code, country_code, obs_date,
    (abs(18 - temperature_mean) + (18 - temperature_mean)) / 2 AS heating_degree_days,
    (abs(18 - temperature_mean) - (18 - temperature_mean)) / 2 AS cooling_degree_days
FROM climate_daily
QUALIFY climate_id = max(climate_id) OVER (PARTITION BY subzone_code, obs_date)
