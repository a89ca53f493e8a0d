-- Department codes 1-8 carried by active doctors' tags, named by staff category.
WITH held AS (
    SELECT DISTINCT trim(tok) AS depcode
    FROM doctor, unnest(string_split(trim(coalesce(hos_guid, '')), ',')) AS u(tok)
    WHERE active = 'Y' AND regexp_full_match(trim(tok), '[1-8]')
),
names AS (
    SELECT * FROM (VALUES ('1', 'doctor'), ('2', 'dentist'), ('3', 'anesthesia'), ('4', 'surgery'), ('5', 'ttm'),
                          ('6', 'pt'), ('7', 'nurse_ipd'), ('8', 'nurse_opd')) AS t(depcode, depname)
)
SELECT h.depcode, n.depname FROM held h JOIN names n USING (depcode)
