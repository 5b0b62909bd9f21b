WITH zones AS (
    SELECT country_code, year(ts) AS load_year, zone_code, avg(quantity) AS mw
    FROM $current_loads GROUP BY ALL
),
classed AS (
    SELECT load_year, mw, population AS people,
        if(population IS NULL, 'Unknown', $profile_class) AS profile_name
    FROM (SELECT country_code, load_year, sum(mw) AS mw FROM zones GROUP BY ALL) c
    ASOF LEFT JOIN (FROM $indicator_integration WHERE population > 0) p
        ON c.country_code = p.country_code AND load_year >= data_year
)
SELECT load_year, profile_name, count(*) AS countries, sum(mw) AS total_load_mw,
    sum(people) AS population, sum(mw) * 1000000 / sum(people) AS watts_per_capita
FROM classed GROUP BY ALL
