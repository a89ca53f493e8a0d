-- Active doctors whose lower-cased name contains 'ri'.
SELECT code, name, position_id FROM doctor WHERE active = 'Y' AND contains(lower(name), 'ri')
