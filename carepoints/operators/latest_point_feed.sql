-- Each item's rank-1 audit row and its number of audit rows.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY icode ORDER BY update_datetime DESC NULLS FIRST,
                                 p4p_point_log_id DESC NULLS FIRST) AS rk,
           count(*) OVER (PARTITION BY icode) AS changes
    FROM p4p_point_log
)
SELECT icode, point_new, update_datetime, officer_name, p4p_point_log_id, changes FROM ranked WHERE rk = 1
