SELECT coalesce(COLUMNS('_id|consumption|amount'), 0),
    coalesce(COLUMNS('temperature_avg|humidity|precipitation|wind_speed'), -99.99),
    coalesce(wind_direction, -999) AS wind_direction,
    coalesce(COLUMNS('air_pressure|cloud_cover'), -99.99), created_at
FROM staged_facts
