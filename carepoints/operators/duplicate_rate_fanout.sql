-- Items with repeated rate rows and the extra report rows and points they create.
WITH repeated AS (
    SELECT icode, count(*) AS rate_rows, count(DISTINCT point) AS distinct_points, bool_or(point IS NULL) AS has_null_point,
           coalesce(sum(point), 0) AS rate_points
    FROM p4p_doctor_point WHERE icode IS NOT NULL GROUP BY icode HAVING count(*) >= 2
),
lines AS (
    SELECT icode, count(*) AS n FROM opitemrece
    WHERE vstdate BETWEEN DATE '2023-10-01' AND DATE '2025-09-30' GROUP BY icode
)
SELECT r.icode, r.rate_rows, r.distinct_points, r.has_null_point, coalesce(l.n, 0) AS lines,
       coalesce(l.n, 0) * (r.rate_rows - 1) AS extra_rows, coalesce(l.n, 0) * r.rate_points AS report_points
FROM repeated r LEFT JOIN lines l ON l.icode = r.icode
