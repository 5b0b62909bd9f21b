WITH hours AS (
    SELECT *, coalesce(h.relativehumidity_2m, h.relative_humidity_2m) AS humidities,
        coalesce(h.cloudcover, h.cloud_cover) AS clouds
    FROM $hourly_entries
)
SELECT response_id, subzone_code, ts, if(h.shortwave_radiation IS NULL, 1, 2) AS layout,
    if(h.temperature_2m IS NULL, 0, h.temperature_2m[i]) AS temperature_avg,
    if(humidities IS NULL, 0, humidities[i]) AS humidity,
    if(clouds IS NULL, 0, clouds[i]) AS cloud_cover,
    if(h.pressure_msl IS NULL, 1013.25, h.pressure_msl[i]) AS air_pressure,
    if(layout = 1, (100 - cloud_cover) * 10, h.shortwave_radiation[i]) AS solar_radiation
FROM hours
