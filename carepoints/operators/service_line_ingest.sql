-- Service lines with a service date, an item code and a patient number.
SELECT * FROM opitemrece
WHERE vstdate IS NOT NULL AND trim(coalesce(icode, '')) <> '' AND trim(coalesce(hn, '')) <> ''
