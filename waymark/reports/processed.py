"""Reports that compute the processed tables without writing them."""

from pyspark.sql import DataFrame, SparkSession

from waymark.reports import sql_fragments as sql
from waymark.reports.inputs import DataDir, Inputs


def clean_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return deduplicated events, excluding those with no user ID or an implausible timestamp."""
    return Inputs(spark, data_dir).whole_events


CLEAN_EVENTS_SQL = f"WITH {sql.CLEAN_EVENTS_CTE} SELECT * FROM clean"


def user_daily_activity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count events, sessions and AI queries per user and day."""
    return Inputs(spark, data_dir).daily_activity


USER_DAILY_ACTIVITY_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}
SELECT user_id, event_ts::DATE AS activity_date, count(event_id) AS n_events,
    count(DISTINCT session_id) AS n_sessions,
    count(*) FILTER (event_name = 'ai_query_submitted') AS ai_events
FROM clean GROUP BY ALL
"""


def user_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each user with activation, adoption and subscription flags and AI usage counts."""
    return Inputs(spark, data_dir).features()


USER_FEATURES_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE}
SELECT * EXCLUDE (n_sessions, n_events, n_active_days, n_projects, n_documents) FROM features
"""
