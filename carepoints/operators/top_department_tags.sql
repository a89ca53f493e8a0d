-- The 20 most frequent raw doctor tag strings.
WITH counts AS (
    SELECT hos_guid, count(*) AS doctor_count FROM doctor WHERE hos_guid IS NOT NULL AND hos_guid <> '' GROUP BY hos_guid
)
SELECT hos_guid, doctor_count, CAST(row_number() OVER w AS INTEGER) AS rank FROM counts
WINDOW w AS (ORDER BY doctor_count DESC, hos_guid)
QUALIFY row_number() OVER w <= 20
