-- The records that each staff record reaches through shared logins.
WITH RECURSIVE held AS (
    SELECT DISTINCT member_recid,
        nullif(translate(trim(member_identifier, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
            AS login
    FROM member_list
),
reaches AS (
    SELECT member_recid AS origin, member_recid AS reached FROM held
    UNION
    SELECT origin, other.member_recid
    FROM reaches JOIN held ON reached = held.member_recid JOIN held AS other USING (login)
)
SELECT origin AS member_recid, min(reached) AS group_id, count(DISTINCT reached) AS record_count,
    count(DISTINCT login) AS login_count
FROM reaches
JOIN held ON reached = held.member_recid
GROUP BY origin
