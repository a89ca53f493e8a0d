-- Visits, scored lines, points and service span per patient number.
SELECT l.hn, count(DISTINCT l.vn) AS visits, count(*) AS line_count, coalesce(sum(r.point), 0) AS total_point,
       min(l.vstdate) AS first_date, max(l.vstdate) AS last_date
FROM opitemrece l JOIN p4p_doctor_point r ON r.icode = l.icode
WHERE l.vstdate BETWEEN DATE '2023-10-01' AND DATE '2025-09-30'
GROUP BY l.hn
