SELECT CASE WHEN country_code IS NOT NULL THEN 'country'
        WHEN data_quality_score IS NOT NULL THEN 'score' ELSE 'all' END AS level,
    coalesce(country_code, data_quality_score::VARCHAR) AS group_value,
    count(*) AS profiles, count(DISTINCT country_code) AS countries,
    count(DISTINCT data_year) AS years, avg(data_quality_score) AS avg_score,
    count(*) FILTER (data_quality_score >= 10) AS complete_profiles
FROM $indicator_integration
GROUP BY GROUPING SETS ((), (country_code), (data_quality_score))
