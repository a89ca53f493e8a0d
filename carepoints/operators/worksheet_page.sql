-- First 100 worksheet rows by icode descending, every column descending with NULL first as a tie-breaker.
SELECT CAST(row_number() OVER w AS INTEGER) AS row_no, *
FROM tmp_p4p_point
WINDOW w AS (ORDER BY icode DESC NULLS FIRST, income_name DESC NULLS FIRST, meaning DESC NULLS FIRST, price DESC NULLS FIRST,
             point_old DESC NULLS FIRST, point_new DESC NULLS FIRST, icd9cm DESC NULLS FIRST)
QUALIFY row_number() OVER w <= 100
