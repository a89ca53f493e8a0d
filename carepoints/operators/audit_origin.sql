-- Whether a worksheet edit, an import or a rate edit wrote each audit row.
WITH edits AS (
    SELECT icode, changed_at AS at, old_point AS old, new_point AS new, count(*) AS edits FROM tmp_p4p_point_log GROUP BY ALL
),
ranked AS (
    SELECT l.*, e.edits, row_number() OVER (
        PARTITION BY l.icode, l.update_datetime, round(l.point_old, 2), round(l.point_new, 2)
        ORDER BY p4p_point_log_id DESC NULLS LAST, point_old DESC NULLS LAST, point_new DESC NULLS LAST) AS nth
    FROM p4p_point_log l LEFT JOIN edits e ON l.icode IS NOT DISTINCT FROM e.icode AND l.update_datetime IS NOT DISTINCT FROM e.at
        AND round(l.point_old, 2) IS NOT DISTINCT FROM e.old AND round(l.point_new, 2) IS NOT DISTINCT FROM e.new
),
marked AS (SELECT *, coalesce(nth <= edits, false) AS worksheet FROM ranked),
firsts AS (
    SELECT *, row_number() OVER (
        PARTITION BY icode, worksheet ORDER BY update_datetime NULLS LAST, p4p_point_log_id NULLS LAST, point_old NULLS LAST, point_new NULLS LAST) AS n
    FROM marked
)
SELECT p4p_point_log_id, icode, point_old, point_new, update_datetime,
       CASE WHEN worksheet THEN 'worksheet' WHEN n = 1 AND point_old IS NULL AND point_new = 0 THEN 'import' ELSE 'rate_edit' END AS origin
FROM firsts
