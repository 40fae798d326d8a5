-- The closest staff records of each typed name, by comparing it with every staff name.
WITH names AS (
    SELECT member_name AS name, NULL AS owner FROM project_time WHERE member_name IS NOT NULL
    UNION
    SELECT concat(first_name, ' ', last_name), member_recid FROM member_list
),
forms AS (
    SELECT *, nullif(array_to_string(list_sort(regexp_extract_all(
        translate(nfc_normalize(name), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ ,]+')), ' '), '') AS form
    FROM names
),
-- levenshtein counts bytes, so each character is first given a one-byte stand-in. That allows 127 characters.
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY place) AS letters, string_agg(chr(place), '' ORDER BY place) AS stand_ins
    FROM (SELECT letter, (row_number() OVER ())::INTEGER AS place
        FROM (SELECT DISTINCT unnest(string_split(form, '')) AS letter FROM forms))
),
coded AS (
    SELECT *, translate(form, (SELECT letters FROM alphabet), (SELECT stand_ins FROM alphabet)) AS code FROM forms
),
closest AS (
    SELECT typed.name, staff.owner, levenshtein(typed.code, staff.code)::INTEGER AS distance
    FROM (FROM coded WHERE owner IS NULL) AS typed
    LEFT JOIN (FROM coded WHERE owner IS NOT NULL) AS staff ON levenshtein(typed.code, staff.code) <= 1
    QUALIFY rank() OVER (PARTITION BY typed.name ORDER BY distance) = 1
)
SELECT name AS member_name, distance, count(DISTINCT owner) AS candidate_count,
    if(candidate_count = 1, min(owner), NULL) AS member_recid
FROM closest
GROUP BY name, distance
