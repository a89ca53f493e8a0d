-- Service-line items with no rate row.
SELECT l.icode, count(*) AS line_count, min(l.vstdate) AS first_date, max(l.vstdate) AS last_date,
       count(DISTINCT l.doctor) AS doctors, max(n.icode) IS NOT NULL AS in_catalog, max(n.name) AS name, max(n.income) AS income
FROM opitemrece l LEFT JOIN nondrugitems n ON n.icode = l.icode
WHERE NOT EXISTS (SELECT 1 FROM p4p_doctor_point r WHERE r.icode = l.icode)
GROUP BY l.icode
