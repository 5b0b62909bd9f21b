WITH newest AS (
    SELECT natural_key AS zone_code, member_id FROM dimension_keys
    WHERE dimension_name = 'bidding_zone'
    QUALIFY 1 = row_number()
        OVER (PARTITION BY natural_key ORDER BY data_year DESC NULLS LAST, member_id DESC)
)
SELECT row_number() OVER (ORDER BY zone_code) AS weather_zone_id,
    zone_code || '_weather' AS business_key, zone_name || ' Weather Zone' AS weather_zone_name,
    coalesce(member_id, 0) AS bidding_zone_id, coalesce(climate_zone, 'Unknown') AS climate_zone,
    coalesce(elevation_avg, 0) AS elevation_avg,
    coalesce(coastal_proximity, 'Unknown') AS coastal_proximity,
    coalesce(urbanization_level, 'Unknown') AS urbanization_level
FROM bidding_zones LEFT JOIN newest USING (zone_code)
UNION ALL SELECT 0, 'UNKNOWN', 'Unknown', 0, 'Unknown', 0, 'Unknown', 'Unknown'
