-- Activation in every experiment group, and each group's lead over the lowest one.
WITH finishers AS (
    SELECT DISTINCT user_id, true AS finished
    FROM IDENTIFIER(:events)
    WHERE event_name = 'onboarding_completed'
),
per_group AS (
    SELECT
        experiment_group,
        count(*) AS n_users,
        count(finished) AS n_activated,
        round(100D * count(finished) / count(*), 2) AS activation_rate_pct
    FROM IDENTIFIER(:users) LEFT JOIN finishers USING (user_id)
    GROUP BY experiment_group
)
SELECT *, round(activation_rate_pct - min(activation_rate_pct) OVER (), 2) AS lift_vs_lowest_pp
FROM per_group
ORDER BY experiment_group
