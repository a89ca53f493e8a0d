-- Worksheet rows per non-NULL income name.
SELECT income_name, count(*) AS row_count FROM tmp_p4p_point WHERE income_name IS NOT NULL GROUP BY income_name
