-- Positions with tags trimmed at both ends.
SELECT id, name, trim(hos_guid) AS hos_guid FROM doctor_position
