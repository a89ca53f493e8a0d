-- Active members of work group 3 with positions 1, 2 or 3.
SELECT code, name, position_id FROM doctor d
WHERE active = 'Y' AND position_id IN (1, 2, 3)
  AND EXISTS (SELECT 1 FROM p4p_work_group_doctor m WHERE m.group_id = 3 AND m.doctor_code = d.code)
