-- The 100 newest operations: procedure-income (10) lines, starting at vstdate plus vsttime (midnight if unreadable).
WITH ops AS (
    SELECT DISTINCT vn, hn, icode, doctor, vstdate,
           coalesce(try_strptime(CAST(vstdate AS VARCHAR) || ' ' || vsttime, '%Y-%m-%d %H:%M:%S'),
                    CAST(vstdate AS TIMESTAMP)) AS begin_date_time
    FROM opitemrece WHERE income = '10'
)
SELECT CAST(row_number() OVER w AS INTEGER) AS row_no, vn, hn, icode, doctor, begin_date_time FROM ops
WINDOW w AS (ORDER BY begin_date_time DESC NULLS FIRST, vn DESC NULLS FIRST, icode DESC NULLS FIRST,
             hn DESC NULLS FIRST, doctor DESC NULLS FIRST)
QUALIFY row_number() OVER w <= 100
