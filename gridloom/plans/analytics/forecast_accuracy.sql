SELECT zone_code, date_trunc('month', ts)::DATE AS month_start,
    hour(ts) IN (7, 8, 9, 17, 18, 19, 20) AS is_peak_hour, count(*) AS pairs,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    avg(miss / actual_load * 100) AS bias_percentage, avg(abs(miss) / actual_load * 100) AS mape
FROM (SELECT *, forecasted_load - actual_load AS miss FROM $load_forecast_alignment)
WHERE actual_load > 0 AND miss IS NOT NULL
GROUP BY ALL
