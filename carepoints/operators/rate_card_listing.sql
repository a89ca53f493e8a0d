-- Every rate row with its item and income names.
SELECT r.*, n.name AS item_name, i.name AS income_name
    FROM p4p_doctor_point r
    LEFT JOIN nondrugitems n ON n.icode = r.icode
    LEFT JOIN income i ON i.income = r.income
