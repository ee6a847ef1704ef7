-- The assistant's users in four equally large tiers by their number of queries.
-- NTILE would sort all users in one task. Users with equal counts are interchangeable, so the
-- tiers are cut from a histogram of the counts, which n queries keep below sqrt(2n) rows.
WITH histogram AS (
    SELECT queries, count(*) AS n_users
    FROM (
        SELECT count(*) AS queries
        FROM IDENTIFIER(:events)
        WHERE event_name = 'ai_query_submitted'
        GROUP BY user_id
    )
    GROUP BY queries
),
placed AS (
    SELECT *, sum(n_users) OVER (ORDER BY queries) AS last_place, sum(n_users) OVER () AS n
    FROM histogram
),
-- How many users of each count have their places inside each tier.
shares AS (
    SELECT
        quartile,
        queries,
        least(last_place, quartile * (n DIV 4) + least(quartile, n % 4))
            - greatest(last_place - n_users, earlier * (n DIV 4) + least(earlier, n % 4))
            AS members
    FROM (SELECT *, posexplode(sequence(1, 4)) AS (earlier, quartile) FROM placed)
)
SELECT
    quartile,
    elt(quartile, 'Low engagement', 'Medium engagement', 'High engagement', 'Power users')
        AS segment,
    sum(members) AS n_users,
    round(sum(members * queries) / sum(members), 2) AS avg_ai_queries,
    min(queries) AS min_queries,
    max(queries) AS max_queries
FROM shares
WHERE members > 0
GROUP BY quartile
ORDER BY quartile
