SELECT zone_code, ts,
    sum(quantity) FILTER (code = 'B01') AS biomass,
    sum(quantity) FILTER (code IN ('B02', 'B05')) AS coal,
    sum(quantity) FILTER (code IN ('B03', 'B04')) AS gas,
    sum(quantity) FILTER (code = 'B06') AS oil,
    sum(quantity) FILTER (code = 'B09') AS geothermal,
    sum(quantity) FILTER (code IN ('B10', 'B11', 'B12')) AS hydro,
    sum(quantity) FILTER (code = 'B13') AS marine,
    sum(quantity) FILTER (code = 'B14') AS nuclear,
    sum(quantity) FILTER (code = 'B16') AS solar,
    sum(quantity) FILTER (code = 'B17') AS waste,
    sum(quantity) FILTER (code IN ('B18', 'B19')) AS wind,
    sum(quantity) FILTER (NOT regexp_full_match(code, 'B(0[1-69]|1[0-46-9])')) AS other
FROM (SELECT *, coalesce(generation_type, '') AS code FROM $current_readings)
WHERE data_type = 'generation'
GROUP BY ALL
