-- Every work group with its member count.
SELECT g.id, g.name, g.note, g.created_at, count(m.id) AS doctor_count
FROM p4p_work_group g LEFT JOIN p4p_work_group_doctor m ON m.group_id = g.id
GROUP BY g.id, g.name, g.note, g.created_at
