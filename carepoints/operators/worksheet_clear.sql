-- Rows removed by clearing the worksheet.
SELECT count(*) AS deleted_count FROM tmp_p4p_point
