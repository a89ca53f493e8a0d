-- Summary of importing income '06': offered rows, new rates, skipped rows and new worksheet rows.
WITH offered AS (SELECT * FROM nondrugitems WHERE income = '06' AND istatus = 'Y'),
new_rates AS (
    SELECT DISTINCT icode FROM offered o
    WHERE NOT EXISTS (SELECT 1 FROM p4p_doctor_point r WHERE r.icode = o.icode)
),
new_sheet AS (
    SELECT DISTINCT icode FROM offered o
    WHERE NOT EXISTS (SELECT 1 FROM tmp_p4p_point w WHERE w.icode = o.icode)
)
SELECT '06' AS income, (SELECT count(*) FROM offered) AS offered, (SELECT count(*) FROM new_rates) AS rates_inserted,
       (SELECT count(*) FROM offered) - (SELECT count(*) FROM new_rates) AS rates_skipped,
       (SELECT count(*) FROM new_sheet) AS worksheet_inserted, 0 AS updated
