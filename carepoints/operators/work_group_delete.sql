-- Groups left after deleting ids 2, 5 and 99, with their remaining members.
SELECT g.id, g.name, g.note, g.created_at, count(m.id) AS member_count
FROM p4p_work_group g LEFT JOIN p4p_work_group_doctor m ON m.group_id = g.id
WHERE g.id NOT IN (2, 5, 99)
GROUP BY g.id, g.name, g.note, g.created_at
