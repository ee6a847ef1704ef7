-- Retention of each signup month over weeks 0 to 8.
-- Each user's events shrink to a set of dates (at most 3,653) before they meet the users table.
WITH calendars AS (
    SELECT user_id, collect_set(CAST(event_ts AS DATE)) AS dates
    FROM IDENTIFIER(:events)
    GROUP BY user_id
),
active_days AS (
    SELECT
        date_format(signup_date, 'yyyy-MM') AS cohort_month,
        transform(dates, seen -> datediff(seen, signup_date)) AS days
    FROM IDENTIFIER(:users) LEFT JOIN calendars USING (user_id)
),
-- Nine weeks allow 512 patterns of activity, so this is a small table.
patterns AS (
    SELECT
        cohort_month,
        aggregate(
            filter(days, day -> day BETWEEN 0 AND 62),
            0,
            (weeks, day) -> weeks | shiftleft(1, CAST(day DIV 7 AS INT))
        ) AS week_bits,
        count(*) AS n_users
    FROM active_days
    GROUP BY ALL
),
cells AS (
    SELECT
        cohort_month,
        week_number,
        sum(n_users * getbit(week_bits, week_number)) AS active_users,
        sum(n_users) AS cohort_size
    FROM (SELECT *, explode(sequence(0, 8)) AS week_number FROM patterns)
    GROUP BY cohort_month, week_number
)
SELECT *, round(100D * active_users / cohort_size, 2) AS retention_pct
FROM cells
WHERE active_users > 0
ORDER BY cohort_month, week_number
