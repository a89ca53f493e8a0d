-- Positions whose trimmed tags hold '2' as an exact token.
SELECT id, name, trim(hos_guid) AS hos_guid FROM doctor_position WHERE (trim(hos_guid) = '2' OR starts_with(trim(hos_guid), '2,') OR ends_with(trim(hos_guid), ',2') OR contains(trim(hos_guid), ',2,'))
