-- Active items of income '06' that are not on the rate card.
SELECT icode, name, income, istatus, unitprice FROM nondrugitems n
WHERE income = '06' AND istatus = 'Y' AND NOT EXISTS (SELECT 1 FROM p4p_doctor_point r WHERE r.icode = n.icode)
