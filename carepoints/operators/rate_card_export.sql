-- The rate-card export rows, numbered by income, icode, id and point with NULL last.
WITH listing AS (
    SELECT r.*, n.name AS item_name, i.name AS income_name
    FROM p4p_doctor_point r
    LEFT JOIN nondrugitems n ON n.icode = r.icode
    LEFT JOIN income i ON i.income = r.income
)
SELECT CAST(row_number() OVER (ORDER BY income ASC NULLS LAST, icode ASC NULLS LAST, p4p_items_point_id ASC NULLS LAST,
                                point ASC NULLS LAST) AS INTEGER) AS row_no,
       icode, item_name, income, income_name, CAST(coalesce(point, 0) AS DECIMAL(15,3)) AS point, istatus, update_datetime
FROM listing
