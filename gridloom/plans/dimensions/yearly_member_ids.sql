-- The id that a lookup finds for each natural key and year.
SELECT dimension_name, natural_key, data_year, max(member_id) AS member_id
FROM dimension_keys WHERE data_year IS NOT NULL GROUP BY ALL
