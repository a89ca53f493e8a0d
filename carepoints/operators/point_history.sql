-- Audit rows ranked per item, newest first, rank 1 flagged.
SELECT *, CAST(row_number() OVER w AS INTEGER) AS rank_in_item, row_number() OVER w = 1 AS is_latest
FROM p4p_point_log
WINDOW w AS (PARTITION BY icode ORDER BY update_datetime DESC NULLS FIRST, p4p_point_log_id DESC NULLS FIRST)
