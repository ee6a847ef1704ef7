-- Hours from signup to every completed onboarding: the mean, the value at place n/2 rounded
-- down, and the true median. Nothing sorts all the waits: the search for the middle goes from
-- totals per hour to the seconds of that hour, and then to the waits within that second.
WITH completions AS (
    SELECT user_id, event_ts, pmod(hash(ingest_seq), 1024) AS salt
    FROM IDENTIFIER(:events)
    WHERE event_name = 'onboarding_completed'
),
-- A signup date goes to each salt that its user occurs in, which spreads a busy account.
signups AS (
    SELECT user_id, salt, CAST(signup_date AS TIMESTAMP_NTZ) AS signed_up
    FROM (SELECT DISTINCT user_id, salt FROM completions) JOIN IDENTIFIER(:users) USING (user_id)
),
waits AS (
    SELECT CAST(event_ts - signed_up AS DECIMAL(18, 6)) AS wait, count(*) AS n
    FROM completions JOIN signups USING (user_id, salt)
    GROUP BY ALL
),
per_second AS (SELECT floor(wait) AS whole_seconds, sum(n) AS n FROM waits GROUP BY ALL),
per_hour AS (
    SELECT floor(floor(wait) / 3600D) AS whole_hours, sum(n) AS n, sum(wait * n) AS waited
    FROM waits
    GROUP BY ALL
),
placed_hours AS (
    SELECT
        *,
        sum(n) OVER (ORDER BY whole_hours) - n AS earlier,
        sum(n) OVER () AS n_waits,
        CAST(sum(waited) OVER () AS DOUBLE) AS total_wait
    FROM per_hour
),
-- Null-safe joins imply no filter on the waits, so all their uses share one shuffle.
placed_seconds AS (
    SELECT
        s.*,
        earlier + sum(s.n) OVER (PARTITION BY whole_hours ORDER BY whole_seconds) - s.n AS earlier,
        n_waits,
        total_wait
    FROM per_second s JOIN placed_hours h ON floor(whole_seconds / 3600D) <=> whole_hours
    WHERE n_waits DIV 2 BETWEEN h.earlier AND h.earlier + h.n
),
middle AS (
    SELECT
        CAST(wait AS DOUBLE) AS wait,
        earlier + sum(w.n) OVER (PARTITION BY whole_seconds ORDER BY w.wait) AS last_place,
        n_waits,
        total_wait
    FROM waits w JOIN placed_seconds s ON floor(wait) <=> whole_seconds
    WHERE n_waits DIV 2 BETWEEN earlier AND earlier + s.n
)
SELECT
    coalesce(max(n_waits), 0) AS n_activations,
    round(max(total_wait) / (3600 * max(n_waits)), 2) AS avg_hours_to_activate,
    round(min(wait) FILTER (WHERE n_waits > 1 AND last_place >= n_waits DIV 2) / 3600, 2)
        AS median_hours_to_activate,
    round(
        (
            min(wait) FILTER (WHERE last_place >= (n_waits + 1) DIV 2)
            + min(wait) FILTER (WHERE last_place > n_waits DIV 2)
        ) / 7200,
        2
    ) AS true_median_hours
FROM middle
