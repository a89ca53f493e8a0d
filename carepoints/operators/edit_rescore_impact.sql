-- Per doctor: full-history report points before and after applying every point edit.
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
),
finals AS (SELECT icode, arg_max_null(point_new, seq) AS point_new FROM audit GROUP BY icode),
after_rates AS (
    SELECT r.icode, CASE WHEN f.icode IS NULL THEN r.point ELSE f.point_new END AS point
    FROM p4p_doctor_point r LEFT JOIN finals f ON f.icode = r.icode
),
lines AS (
    SELECT l.icode, d.code AS doctor_code FROM opitemrece l LEFT JOIN doctor d ON d.code = l.doctor
    WHERE l.vstdate BETWEEN DATE '2023-10-01' AND DATE '2025-09-30'
),
before_side AS (SELECT l.doctor_code, sum(r.point) AS pts FROM lines l JOIN p4p_doctor_point r ON r.icode = l.icode GROUP BY 1),
after_side AS (SELECT l.doctor_code, sum(r.point) AS pts FROM lines l JOIN after_rates r ON r.icode = l.icode GROUP BY 1)
SELECT coalesce(b.doctor_code, a.doctor_code) AS doctor_code, coalesce(b.pts, 0) AS points_before, coalesce(a.pts, 0) AS points_after,
       coalesce(a.pts, 0) - coalesce(b.pts, 0) AS delta
FROM before_side b FULL JOIN after_side a ON a.doctor_code IS NOT DISTINCT FROM b.doctor_code
