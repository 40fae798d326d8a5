-- Each member's top and depth, from the list of everyone they reach.
WITH RECURSIVE listed AS (
    SELECT member_identifier, max(reports_to) AS reports_to
    FROM member_list
    WHERE extracted_at = (SELECT max(extracted_at) FROM member_list) AND member_identifier <> ''
    GROUP BY ALL
),
members AS (
    SELECT below.member_identifier, above.member_identifier AS manager_identifier
    FROM listed AS below
    LEFT JOIN listed AS above
        ON below.reports_to = above.member_identifier AND below.reports_to <> below.member_identifier
),
reaches AS (
    SELECT member_identifier AS origin, member_identifier AS reached FROM members
    UNION
    SELECT origin, manager_identifier
    FROM reaches JOIN members ON reached = member_identifier
    WHERE manager_identifier IS NOT NULL
),
walks AS (
    SELECT origin, max(reached) FILTER (manager_identifier IS NULL) AS top_identifier, count(*) - 1 AS steps,
        bool_or(manager_identifier = origin) AS comes_back
    FROM reaches JOIN members ON reached = member_identifier
    GROUP BY ALL
)
SELECT member_identifier, manager_identifier,
    CASE WHEN top_identifier IS NOT NULL THEN 'rooted' WHEN comes_back THEN 'in_loop' ELSE 'below_loop' END AS status,
    top_identifier, if(top_identifier IS NULL, NULL, steps)::INTEGER AS depth
FROM members
JOIN walks ON origin = member_identifier
