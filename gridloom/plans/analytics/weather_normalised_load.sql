WITH points AS (
    SELECT zone_code, ts::DATE AS load_date, quantity, greatest(18 - temperature_avg, 0) AS degrees
    FROM $current_loads l
    JOIN $country_weather w ON l.country_code = w.country_code AND date_trunc('hour', ts) = hour_start
    WHERE temperature_avg IS NOT NULL
),
fits AS (
    SELECT zone_code, avg(degrees) AS usual,
        if(max(degrees) - min(degrees) < 0.001, 0, regr_slope(quantity, degrees)) AS mw_per_degree
    FROM points GROUP BY ALL
)
SELECT zone_code, load_date, avg(quantity) AS avg_load, avg(degrees) AS avg_heating_degrees,
    mw_per_degree, avg(quantity) - mw_per_degree * (avg(degrees) - usual) AS normalised_load
FROM points JOIN fits USING (zone_code)
GROUP BY zone_code, load_date, mw_per_degree, usual
