-- The id that a lookup finds for each natural key.
SELECT dimension_name, natural_key, max(member_id) AS member_id FROM dimension_keys GROUP BY ALL
