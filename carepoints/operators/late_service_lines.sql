-- Per service month: lines recorded on or after the 6th of the next month, and their rated points.
WITH late AS (
    SELECT * FROM opitemrece
    WHERE rxdatetime IS NOT NULL AND rxdatetime >= CAST(date_trunc('month', vstdate) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)
),
items AS (SELECT icode, count(*) AS rate_rows, coalesce(sum(point), 0) AS rate_points FROM p4p_doctor_point GROUP BY icode)
SELECT date_trunc('month', l.vstdate)::DATE AS month, count(*) AS late_lines, count(i.rate_rows) AS late_rated_lines,
       coalesce(sum(i.rate_points), 0) AS late_points,
       CAST(max(date_diff('day', l.vstdate, CAST(l.rxdatetime AS DATE))) AS INTEGER) AS max_delay_days
FROM late l LEFT JOIN items i ON i.icode = l.icode
GROUP BY 1
