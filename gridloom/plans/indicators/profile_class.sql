-- The income class of the enclosing query's profile.
SELECT CASE
    WHEN gdp_per_capita > 40000 THEN 'High Income - '
        || if(coalesce(unemployment_rate, 0) < 5, 'Low', 'Moderate') || ' Unemployment'
    WHEN gdp_per_capita > 25000 THEN 'Middle Income - '
        || if(coalesce(unemployment_rate, 0) < 8, 'Low', 'High') || ' Unemployment'
    ELSE 'Lower Middle Income' END
