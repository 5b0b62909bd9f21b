-- The condition label of the enclosing query's row.
SELECT CASE
    WHEN precipitation > 5 THEN if(temperature_avg < 0, 'Snow', 'Rain')
    WHEN wind_speed > 50 THEN 'Windy'
    WHEN cloud_cover < 20 THEN 'Clear'
    WHEN cloud_cover < 50 THEN 'Partly Cloudy'
    WHEN cloud_cover < 80 THEN 'Cloudy'
    ELSE 'Overcast' END
