-- The activation funnel. Signup comes from the users table; a conversion without a base is null.
WITH stages AS (
    SELECT * FROM VALUES
        (1, 'signup'),
        (2, 'onboarding_started'),
        (3, 'onboarding_completed'),
        (4, 'project_created'),
        (5, 'ai_assistant_opened'),
        (6, 'output_saved')
        AS named(stage_order, stage)
),
heads AS (
    SELECT 'signup' AS stage, count(*) AS n FROM IDENTIFIER(:users)
    UNION ALL
    SELECT event_name, count(DISTINCT user_id)
    FROM IDENTIFIER(:events)
    WHERE event_name IN (
        'onboarding_started', 'onboarding_completed', 'project_created',
        'ai_assistant_opened', 'output_saved'
    )
    GROUP BY event_name
),
reached AS (
    SELECT stage_order, stage, coalesce(n, 0) AS users_reached
    FROM stages LEFT JOIN heads USING (stage)
)
SELECT
    *,
    round(try_divide(100D * users_reached, lag(users_reached) OVER journey), 2)
        AS conversion_from_previous_pct,
    round(try_divide(100D * users_reached, first(users_reached) OVER journey), 2)
        AS conversion_from_start_pct
FROM reached
WINDOW journey AS (ORDER BY stage_order)
ORDER BY stage_order
