-- The catalogue row of each country's least zone code.
SELECT * FROM bidding_zones QUALIFY zone_code = min(zone_code) OVER (PARTITION BY country_code)
