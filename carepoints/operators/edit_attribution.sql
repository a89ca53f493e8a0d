-- Officer stamped on each edit's audit row.
SELECT seq, officer_id, coalesce(officer_name, 'system') AS officer_name FROM p4p_point_edit
