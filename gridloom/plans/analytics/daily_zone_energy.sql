SELECT zone_code, timezone(coalesce(timezone, 'UTC'), timezone('UTC', hour_start))::DATE AS local_date,
    count(DISTINCT hour_start) FILTER (data_type = 'actual_load') AS load_hours,
    sum(if(data_type = 'actual_load', amount, 0)) AS consumption_mwh,
    sum(if(data_type = 'generation', amount, 0)) AS generation_mwh,
    sum(if(data_type = 'generation' AND generation_type IN (
        'B01', 'B09', 'B11', 'B12', 'B13', 'B15', 'B16', 'B18', 'B19'), amount, 0)) AS renewable_mwh,
    if(generation_mwh > 0, renewable_mwh / generation_mwh * 100, NULL) AS renewable_percentage
FROM $hourly_energy LEFT JOIN bidding_zones USING (zone_code)
WHERE data_type IN ('actual_load', 'generation')
GROUP BY 1, 2
