-- The positive population of each country and year.
SELECT country_code, time_period::INT AS population_year, value AS population
FROM $current_indicators
WHERE dataset_name = 'population' AND length(time_period) = 4 AND value > 0
