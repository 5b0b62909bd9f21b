WITH prices AS (
    SELECT zone_code, ts, quantity,
        if(lag(quantity) OVER times < 0 AND lag(ts) OVER times >= ts - INTERVAL 60 MINUTE, 0, 1) AS opens
    FROM $current_feeds WHERE data_type = 'price'
    WINDOW times AS (PARTITION BY zone_code ORDER BY ts)
)
SELECT zone_code, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
    min(quantity) AS min_price, avg(quantity) AS avg_price
FROM (SELECT *, sum(opens) OVER (PARTITION BY zone_code ORDER BY ts) AS episode FROM prices)
WHERE quantity < 0
GROUP BY zone_code, episode
