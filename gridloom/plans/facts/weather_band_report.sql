WITH labels (weather_key, t, h, p, w) AS (
    VALUES (1, 1, 1, 1, 1), (2, 2, 1, 1, 2), (3, 2, 2, 2, 2), (4, 2, 3, 3, 3), (5, 3, 1, 1, 1),
        (6, 3, 2, 2, 2), (7, 3, 3, 3, 3), (8, 4, 1, 1, 1), (9, 4, 2, 2, 2), (10, 4, 3, 3, 3),
        (11, 5, 1, 1, 1), (12, 5, 2, 2, 2), (13, 5, 3, 4, 4)
),
matches AS (
    SELECT c.subzone_code, c.ts, matching_bands
    FROM $current_weather c JOIN $weather_band_lookup USING (obs_id)
)
SELECT country_code, weather_key, coalesce(matching_bands, 0) > 0 AS fitted,
    ['Bardzo zimno', 'Zimno', 'Umiarkowanie', 'Ciepło', 'Gorąco'][t] AS temperature_category,
    ['Sucho', 'Wilgotno', 'Bardzo wilgotno'][h] AS humidity_category,
    ['Brak', 'Słabe', 'Umiarkowane', 'Silne'][p] AS precipitation_category,
    ['Spokojnie', 'Lekki wiatr', 'Umiarkowany wiatr', 'Silny wiatr'][w] AS wind_category,
    count(*) AS fact_rows, avg(load_avg) AS avg_load, avg(price_avg) AS avg_price
FROM $location_fact_load LEFT JOIN matches USING (subzone_code, ts) JOIN labels USING (weather_key)
GROUP BY ALL
