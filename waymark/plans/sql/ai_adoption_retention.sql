-- Day-30 retention of AI adopters and non-adopters. An association, not an effect.
-- Each user's events shrink to a flag and a set of dates (at most 3,653) before the join.
WITH behaviour AS (
    SELECT
        user_id,
        bool_or(event_name = 'ai_assistant_opened') AS adopted,
        collect_set(CAST(event_ts AS DATE)) AS dates
    FROM IDENTIFIER(:events)
    GROUP BY user_id
),
outcomes AS (
    SELECT
        if(adopted, 'AI adopter', 'Non-adopter') AS segment,
        array_contains(dates, date_add(signup_date, 30)) AS came_back
    FROM IDENTIFIER(:users) LEFT JOIN behaviour USING (user_id)
)
SELECT
    segment,
    count(*) AS n_users,
    count_if(came_back) AS retained_day_30,
    round(100D * count_if(came_back) / count(*), 2) AS retention_day_30_pct
FROM outcomes
GROUP BY segment
