-- Daily pairs and points per recorded doctor over every service line paired with its rate rows.
SELECT l.vstdate, l.doctor, count(*) AS line_count, coalesce(sum(r.point), 0) AS total_point
FROM opitemrece l JOIN p4p_doctor_point r ON r.icode = l.icode
GROUP BY l.vstdate, l.doctor
