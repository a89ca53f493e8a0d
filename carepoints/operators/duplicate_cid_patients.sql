-- Patients sharing a non-empty cid with another patient.
SELECT cid, hn, fname, lname, count(*) OVER (PARTITION BY cid) AS holders
FROM patient WHERE cid IS NOT NULL AND cid <> ''
QUALIFY count(*) OVER (PARTITION BY cid) >= 2
