-- Worksheet row count and sum of latest points.
SELECT count(*) AS row_count, coalesce(sum(point_new), 0) AS total_point_new FROM tmp_p4p_point
