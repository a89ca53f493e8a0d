-- The 100 newest visits built from the service lines.
WITH v AS (SELECT DISTINCT vn, hn, vstdate, vsttime FROM opitemrece)
SELECT CAST(row_number() OVER w AS INTEGER) AS row_no, vn, hn, vstdate, vsttime FROM v
WINDOW w AS (ORDER BY vstdate DESC NULLS FIRST, vsttime DESC NULLS FIRST, vn DESC NULLS FIRST, hn DESC NULLS FIRST)
QUALIFY row_number() OVER w <= 100
