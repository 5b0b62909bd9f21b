SELECT zone_code, ts, l.country_code, quantity AS actual_consumption, population_year, population,
    quantity / population AS per_capita_consumption
FROM $current_loads l
ASOF LEFT JOIN $populations p ON l.country_code = p.country_code AND year(ts) >= population_year
