"""Retention reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waymark.definitions import ALL_SEGMENTS
from waymark.operators import predictions, retention
from waymark.reports import sql_fragments as sql
from waymark.reports.inputs import DataDir, Inputs


def retention_curve(
    spark: SparkSession,
    data_dir: DataDir,
    days: Sequence[int] = retention.RETENTION_DAYS,
) -> DataFrame:
    """Compute day-N retention: the share of all users active exactly N days after signup."""
    inputs = Inputs(spark, data_dir)
    return retention.retention_curve(inputs.users, inputs.activity, days)


RETENTION_CURVE_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.ACTIVE_DAYS_CTE}
SELECT wanted.day, count(user_id) AS retained_users,
    {sql.percent("count(user_id)", "(SELECT count(*) FROM app_users)", 2)} AS retention_pct
FROM (VALUES (1), (7), (14), (30)) wanted(day) LEFT JOIN active_days a ON a.day = wanted.day
GROUP BY wanted.day
"""


def cohort_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the retention matrix by signup month and weeks since signup."""
    inputs = Inputs(spark, data_dir)
    return retention.cohort_retention(inputs.users, inputs.activity)


COHORT_RETENTION_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.ACTIVE_DAYS_CTE},
cohorts AS (
    SELECT user_id, strftime(signup_date, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM app_users
)
SELECT cohort_month, (day // 7)::INT AS weeks_since_signup,
    count(DISTINCT user_id) AS active_users, cohort_size,
    {sql.percent("active_users", "cohort_size", 2)} AS retention_pct
FROM active_days JOIN cohorts USING (user_id) WHERE day >= 0
GROUP BY cohort_month, weeks_since_signup, cohort_size
"""


def behavioural_cohorts(
    spark: SparkSession, data_dir: DataDir, day: int = 30
) -> DataFrame:
    """Compare retention by AI adoption and by activation. Shows association, not causation."""
    inputs = Inputs(spark, data_dir)
    return retention.behavioural_cohorts(inputs.users, inputs.events, day)


BEHAVIOURAL_COHORTS_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE}, {sql.ACTIVE_DAYS_CTE},
cohorts AS (
    SELECT user_id IN (SELECT user_id FROM active_days WHERE day = 30) AS retained,
        unnest(['ai_adopter=' || if(ai_adopter, 'True', 'False'),
            'activated=' || if(activated, 'True', 'False')]) AS cohort
    FROM features
)
SELECT cohort, 30 AS day, count(*) AS n_users,
    {sql.percent("count(*) FILTER (retained)", "count(*)", 2)} AS retention_pct,
    '{retention.ASSOCIATION_NOTE}' AS note
FROM cohorts GROUP BY cohort
"""


def retention_by_segment(
    spark: SparkSession,
    data_dir: DataDir,
    segment_by: Sequence[str] = ALL_SEGMENTS,
    last_day: int = 30,
) -> DataFrame:
    """Compute day-N and unbounded (day N or later) retention curves for each segment."""
    inputs = Inputs(spark, data_dir)
    return retention.retention_by_segment(
        inputs.users, inputs.activity, segment_by, last_day
    )


RETENTION_BY_SEGMENT_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.ACTIVE_DAYS_CTE}, {sql.segment_members_cte(ALL_SEGMENTS)},
curves AS (SELECT *, unnest(range(1, 31))::INT AS day FROM members)
SELECT segment_col, segment_value, c.day, count(DISTINCT c.user_id) AS n_users,
    count(DISTINCT c.user_id) FILTER (a.day = c.day) AS retained_users,
    count(DISTINCT c.user_id) FILTER (a.day >= c.day) AS surviving_users,
    {sql.percent("retained_users", "n_users", 2)} AS retention_pct
FROM curves c LEFT JOIN active_days a ON a.user_id = c.user_id
GROUP BY segment_col, segment_value, c.day
"""


def approx_cohort_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute weekly retention by acquisition channel and signup week; exact at no extra cost."""
    inputs = Inputs(spark, data_dir)
    return retention.channel_cohort_retention(inputs.users, inputs.activity)


APPROX_COHORT_RETENTION_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.ACTIVE_DAYS_CTE},
cohorts AS (
    SELECT *, date_trunc('week', signup_date)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY acquisition_channel, cohort_week) AS cohort_size
    FROM app_users WHERE acquisition_channel IS NOT NULL
)
SELECT acquisition_channel, cohort_week, (day // 7)::INT AS weeks_since_signup, cohort_size,
    count(DISTINCT user_id) AS active_users, 100 * active_users / cohort_size AS retention_pct
FROM cohorts JOIN active_days USING (user_id) WHERE day >= 0 GROUP BY 1, 2, 3, 4
"""


def adjusted_adopter_retention(
    spark: SparkSession, data_dir: DataDir, day: int = 30
) -> DataFrame:
    """Compare the retention of AI adopters with that of similar non-adopters."""
    inputs = Inputs(spark, data_dir)
    return predictions.adjusted_adopter_retention(inputs.users, inputs.events, day)
