-- Stored member rows of work group 3.
SELECT doctor_code AS code, doctor_name AS name FROM p4p_work_group_doctor WHERE group_id = 3
