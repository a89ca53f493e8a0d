-- New worksheet rows of importing income '06': items not yet on the worksheet, with names and prices.
WITH offered AS (SELECT * FROM nondrugitems WHERE income = '06' AND istatus = 'Y'),
absent AS (
    SELECT icode, min(name) AS name, min(unitprice) AS unitprice FROM offered o
    WHERE NOT EXISTS (SELECT 1 FROM tmp_p4p_point w WHERE w.icode = o.icode)
    GROUP BY icode
)
SELECT coalesce((SELECT max(name) FROM income WHERE income = '06'), '') AS income_name, icode,
       coalesce(name, '') AS meaning, CAST(coalesce(unitprice, 0) AS DECIMAL(15,2)) AS price,
       CAST(NULL AS DECIMAL(15,3)) AS point_old, CAST(NULL AS DECIMAL(15,3)) AS point_new, CAST(NULL AS VARCHAR) AS icd9cm
FROM absent
