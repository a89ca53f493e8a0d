-- Page 3 (20 rows per page) of income '06' catalog status rows, clamped to the last page.
WITH status AS (
    SELECT n.icode, n.name, n.income, n.istatus, n.unitprice, r.icode IS NOT NULL AS already_imported
    FROM nondrugitems n LEFT JOIN p4p_doctor_point r ON r.icode = n.icode
    WHERE n.income = '06' AND n.istatus = 'Y'
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY name ASC NULLS LAST, icode ASC NULLS LAST, already_imported) AS row_no FROM status
),
pages AS (SELECT CAST(greatest(1, ceil(count(*) / 20.0)) AS INTEGER) AS page_count FROM status),
chosen AS (SELECT page_count, CAST(least(3, page_count) AS INTEGER) AS page_no FROM pages)
SELECT CAST(row_no AS BIGINT) AS row_no, page_no, page_count, icode, name, income, istatus, unitprice, already_imported
FROM numbered, chosen
WHERE row_no > (page_no - 1) * 20 AND row_no <= page_no * 20
