WITH versions AS (
    SELECT *, make_date(data_year + 1, 1, 1) AS valid_from,
        make_date(lead(data_year, 1, 9999) OVER (PARTITION BY natural_key ORDER BY data_year), 12, 31)
            AS valid_to
    FROM $yearly_member_ids WHERE dimension_name = 'bidding_zone'
)
SELECT reading_id, zone_code, ts, coalesce(a.member_id, 0) AS asof_member_id,
    coalesce(v.member_id, 0) AS valid_member_id, v.valid_from, v.valid_to,
    asof_member_id = valid_member_id AS rules_agree
FROM energy_readings
ASOF LEFT JOIN versions a ON zone_code = a.natural_key AND year(ts) >= a.data_year
LEFT JOIN versions v ON zone_code = v.natural_key AND ts::DATE BETWEEN v.valid_from AND v.valid_to
WHERE data_type = 'actual_load'
