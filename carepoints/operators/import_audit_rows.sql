-- Creation audit rows for the rates that importing income '06' inserts.
WITH offered AS (SELECT * FROM nondrugitems WHERE income = '06' AND istatus = 'Y'),
absent AS (
    SELECT DISTINCT icode FROM offered o
    WHERE NOT EXISTS (SELECT 1 FROM p4p_doctor_point r WHERE r.icode = o.icode)
)
SELECT CAST((SELECT coalesce(max(p4p_point_log_id), 0) FROM p4p_point_log) + row_number() OVER (ORDER BY icode) AS BIGINT)
           AS p4p_point_log_id,
       icode, CAST(NULL AS DECIMAL(15,3)) AS point_old, CAST(0 AS DECIMAL(15,3)) AS point_new,
       TIMESTAMP '2025-10-01 00:00:00' AS update_datetime, CAST(NULL AS INTEGER) AS officer_id, 'system' AS officer_name
FROM absent
