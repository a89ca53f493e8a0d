-- Audit rows of applying every point edit one by one in seq order.
WITH base AS (
    SELECT icode, arg_min(struct_pack(point := point, istatus := istatus),
                          struct_pack(n := p4p_items_point_id IS NULL, id := p4p_items_point_id)) AS b
    FROM p4p_doctor_point WHERE icode IS NOT NULL GROUP BY icode
),
accepted AS (
    SELECT e.*, base.b FROM p4p_point_edit e JOIN base USING (icode)
    WHERE NOT coalesce(e.has_istatus AND length(rtrim(e.istatus)) > 1, false)
),
chained AS (
    SELECT *,
        last_value(CASE WHEN has_point THEN struct_pack(v := point, set := true) END IGNORE NULLS)
            OVER (PARTITION BY icode ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_now,
        last_value(CASE WHEN has_point THEN struct_pack(v := point, set := true) END IGNORE NULLS)
            OVER (PARTITION BY icode ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_before,
        last_value(CASE WHEN has_istatus THEN struct_pack(v := istatus, set := true) END IGNORE NULLS)
            OVER (PARTITION BY icode ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s_now
    FROM accepted
),
audit AS (
    SELECT CAST((SELECT coalesce(max(p4p_point_log_id), 0) FROM p4p_point_log) + row_number() OVER (ORDER BY seq) AS BIGINT)
               AS p4p_point_log_id,
           seq, icode,
           CAST(CASE WHEN p_before IS NOT NULL THEN p_before.v ELSE b.point END AS DECIMAL(15,3)) AS point_old,
           CAST(CASE WHEN p_now IS NOT NULL THEN p_now.v ELSE b.point END AS DECIMAL(15,3)) AS point_new,
           CASE WHEN s_now IS NOT NULL THEN s_now.v ELSE b.istatus END AS istatus_new,
           ts AS update_datetime, officer_id, coalesce(officer_name, 'system') AS officer_name
    FROM chained
)
SELECT p4p_point_log_id, seq, icode, point_old, point_new, update_datetime, officer_id, officer_name FROM audit
