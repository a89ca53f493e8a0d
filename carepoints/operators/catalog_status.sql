-- Active items of income '06', one row per matching rate row, flagged when rated.
SELECT n.icode, n.name, n.income, n.istatus, n.unitprice, r.icode IS NOT NULL AS already_imported
    FROM nondrugitems n LEFT JOIN p4p_doctor_point r ON r.icode = n.icode
    WHERE n.income = '06' AND n.istatus = 'Y'
