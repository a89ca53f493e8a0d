-- Borders of every page of 100 patients by falling patient number.
WITH n AS (SELECT hn, row_number() OVER (ORDER BY hn DESC) AS n FROM patient)
SELECT (n - 1) // 100 + 1 AS page_no, max(hn) AS first_hn, min(hn) AS last_hn, count(*) AS row_count FROM n GROUP BY 1
