-- The rate card as of 2025-01-01 rebuilt from the audit log.
WITH e AS (SELECT * FROM p4p_point_log WHERE icode IS NOT NULL AND update_datetime IS NOT NULL),
before AS (
    SELECT icode, arg_max_null(point_new, struct_pack(t := update_datetime, i := p4p_point_log_id)) AS p
    FROM e WHERE update_datetime <= TIMESTAMP '2025-01-01 00:00:00' GROUP BY icode
),
after AS (
    SELECT icode, arg_min_null(point_old, struct_pack(t := update_datetime, i := p4p_point_log_id)) AS p
    FROM e WHERE update_datetime > TIMESTAMP '2025-01-01 00:00:00' GROUP BY icode
)
SELECT r.p4p_items_point_id, r.icode, r.p4p_items_type_id,
       CAST(CASE WHEN b.icode IS NOT NULL THEN b.p WHEN a.icode IS NOT NULL THEN a.p ELSE r.point END AS DECIMAL(15,3)) AS point,
       r.istatus, r.income, r.begin_date, r.finish_date, r.update_datetime,
       CASE WHEN b.icode IS NOT NULL THEN 'log_before' WHEN a.icode IS NOT NULL THEN 'log_after' ELSE 'current' END
           AS as_of_source
FROM p4p_doctor_point r LEFT JOIN before b ON b.icode = r.icode LEFT JOIN after a ON a.icode = r.icode
WHERE NOT (b.icode IS NULL AND a.icode IS NOT NULL AND a.p IS NULL)
