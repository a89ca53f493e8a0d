-- Visits, patients and lines per service date and recorded doctor.
SELECT vstdate, doctor, count(DISTINCT vn) AS visits, count(DISTINCT hn) AS patients, count(*) AS line_count
FROM opitemrece GROUP BY vstdate, doctor
