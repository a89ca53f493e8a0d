-- Patients whose full name contains a text, whatever its case.
SELECT search_text, hn, fname, lname
FROM patient, (VALUES ('ทองแก้ว'), ('ณี'), ('KARI'), ('ka r'), ('%'), ('สม ')) AS t(search_text)
WHERE contains(lower(fname || ' ' || lname), lower(search_text))
