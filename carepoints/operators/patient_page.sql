-- First 100 patients by hn descending.
SELECT CAST(row_number() OVER (ORDER BY hn DESC) AS INTEGER) AS row_no, *
FROM patient QUALIFY row_number() OVER (ORDER BY hn DESC) <= 100
