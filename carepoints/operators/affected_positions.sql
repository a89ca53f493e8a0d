-- Positions holding '2' before the change plus the selected ids 4, 9, 17 and 99.
SELECT id AS position_id FROM doctor_position WHERE (trim(hos_guid) = '2' OR starts_with(trim(hos_guid), '2,') OR ends_with(trim(hos_guid), ',2') OR contains(trim(hos_guid), ',2,'))
UNION
SELECT CAST(unnest([4, 9, 17, 99]) AS INTEGER)
