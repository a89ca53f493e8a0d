-- Rate rows whose point disagrees with the latest audit entry of the item, or that have none.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY icode ORDER BY update_datetime DESC NULLS FIRST,
                                 p4p_point_log_id DESC NULLS FIRST) AS rk
    FROM p4p_point_log WHERE icode IS NOT NULL
),
latest AS (SELECT icode, point_new, update_datetime FROM ranked WHERE rk = 1)
SELECT r.p4p_items_point_id, r.icode, r.point AS rate_point, l.point_new AS log_point, l.update_datetime AS log_time,
       CASE WHEN l.icode IS NULL THEN 'no_log' ELSE 'mismatch' END AS status
FROM p4p_doctor_point r LEFT JOIN latest l ON l.icode = r.icode
WHERE r.icode IS NOT NULL AND (l.icode IS NULL OR r.point IS DISTINCT FROM l.point_new)
