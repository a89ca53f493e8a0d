-- Daily pairs, points and last record time per recorded doctor over every rated service line.
SELECT l.vstdate, l.doctor, count(*) AS line_count, coalesce(sum(r.point), 0) AS total_point,
       max(l.rxdatetime) AS last_recorded
FROM opitemrece l JOIN p4p_doctor_point r ON r.icode = l.icode
GROUP BY l.vstdate, l.doctor
