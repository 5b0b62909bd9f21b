-- The mean quantity of every series and UTC hour.
SELECT zone_code, data_type, generation_type, date_trunc('hour', ts) AS hour_start,
    avg(quantity) AS amount
FROM $current_readings GROUP BY ALL
