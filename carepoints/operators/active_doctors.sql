-- Doctors whose active flag is exactly 'Y'.
SELECT code, name, position_id FROM doctor WHERE active = 'Y'
