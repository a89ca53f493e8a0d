-- Positions after moving department '2' onto ids 4, 9, 17 and 99.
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
)
SELECT id, name, hos_guid FROM next_positions
