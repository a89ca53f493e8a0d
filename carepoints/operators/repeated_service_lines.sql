-- Groups of identical service lines with two or more copies.
SELECT vn, hn, icode, qty, unitprice, vstdate, vsttime, rxdatetime, doctor, income, count(*) AS copies
FROM opitemrece GROUP BY ALL HAVING count(*) >= 2
