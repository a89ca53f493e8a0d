-- New rate rows of importing income '06': point 0, ids continuing from the largest id in icode order.
WITH offered AS (SELECT * FROM nondrugitems WHERE income = '06' AND istatus = 'Y'),
absent AS (
    SELECT icode, min(istatus) AS istatus, min(income) AS income FROM offered o
    WHERE NOT EXISTS (SELECT 1 FROM p4p_doctor_point r WHERE r.icode = o.icode)
    GROUP BY icode
)
SELECT CAST((SELECT coalesce(max(p4p_items_point_id), 0) FROM p4p_doctor_point) + row_number() OVER (ORDER BY icode) AS INTEGER)
           AS p4p_items_point_id,
       icode, CAST(NULL AS INTEGER) AS p4p_items_type_id, CAST(0 AS DECIMAL(15,3)) AS point,
       coalesce(nullif(istatus, ''), 'Y') AS istatus, income, CAST(NULL AS DATE) AS begin_date,
       CAST(NULL AS DATE) AS finish_date, TIMESTAMP '2025-10-01 00:00:00' AS update_datetime
FROM absent
