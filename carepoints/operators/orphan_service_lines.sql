-- Service-line counts per reference or quantity problem.
WITH flags AS (
    SELECT l.doctor IS NULL AS null_doctor,
           l.doctor IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctor d WHERE d.code = l.doctor) AS unknown_doctor,
           NOT EXISTS (SELECT 1 FROM nondrugitems n WHERE n.icode = l.icode) AS unknown_item,
           NOT EXISTS (SELECT 1 FROM p4p_doctor_point r WHERE r.icode = l.icode) AS unrated_item,
           NOT EXISTS (SELECT 1 FROM patient p WHERE p.hn = l.hn) AS unknown_patient,
           l.qty IS NULL OR l.qty <= 0 AS bad_qty
    FROM opitemrece l
)
SELECT 'null_doctor' AS reason, count(*) FILTER (WHERE null_doctor) AS line_count FROM flags
UNION ALL SELECT 'unknown_doctor', count(*) FILTER (WHERE unknown_doctor) FROM flags
UNION ALL SELECT 'unknown_item', count(*) FILTER (WHERE unknown_item) FROM flags
UNION ALL SELECT 'unrated_item', count(*) FILTER (WHERE unrated_item) FROM flags
UNION ALL SELECT 'unknown_patient', count(*) FILTER (WHERE unknown_patient) FROM flags
UNION ALL SELECT 'bad_qty', count(*) FILTER (WHERE bad_qty) FROM flags
