-- Doctors after copying canonical tags from the positions touched by moving department '2'.
WITH steps AS (
    SELECT id, name, hos_guid,
           list_filter(list_transform(string_split(trim(coalesce(hos_guid, '')), ','), lambda x: trim(x)), lambda x: x <> '' AND x <> '2') AS toks
    FROM doctor_position
),
next_positions AS (
    SELECT id, name,
           CASE WHEN id IN (4, 9, 17, 99) THEN array_to_string(list_append(toks, '2'), ',')
                WHEN coalesce(CASE WHEN len(toks) > 0 THEN array_to_string(toks, ',') END, '') = coalesce(trim(hos_guid), '')
                    THEN hos_guid
                ELSE CASE WHEN len(toks) > 0 THEN array_to_string(toks, ',') END END AS hos_guid
    FROM steps
),
affected AS (
    SELECT id FROM doctor_position WHERE (trim(hos_guid) = '2' OR starts_with(trim(hos_guid), '2,') OR ends_with(trim(hos_guid), ',2') OR contains(trim(hos_guid), ',2,'))
    UNION SELECT CAST(unnest([4, 9, 17, 99]) AS INTEGER)
),
canon AS (
    SELECT n.id,
           list_sort(list_filter(list_transform(string_split(trim(coalesce(n.hos_guid, '')), ','), lambda x: trim(x)),
                                 lambda x: regexp_full_match(x, '[1-8]'))) AS toks
    FROM next_positions n WHERE n.id IN (SELECT id FROM affected)
)
SELECT d.code,
       CASE WHEN c.id IS NOT NULL THEN (CASE WHEN len(c.toks) > 0 THEN array_to_string(c.toks, ',') END)
            ELSE d.hos_guid END AS hos_guid,
       c.id IS NOT NULL AS synced
FROM doctor d LEFT JOIN canon c ON c.id = d.position_id
