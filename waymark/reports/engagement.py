"""Reports on active users, sessions and journeys."""

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import engagement, journeys, sketches
from waymark.reports import sql_fragments as sql
from waymark.reports.inputs import DataDir, Inputs
from waymark.sources import files, tables
from waymark.sources.scratch import create_scratch_folder


def north_star(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the north-star metric: weekly users who received an AI response."""
    return engagement.north_star(Inputs(spark, data_dir).events)


NORTH_STAR_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}
SELECT date_trunc('week', event_ts)::DATE AS week_start,
    week_start || '/' || (week_start + 6) AS week_label,
    count(DISTINCT user_id) AS north_star_wau
FROM clean WHERE event_name = 'ai_response_received' GROUP BY week_start
"""


def north_star_paired(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the stricter north-star metric: weekly users with a query followed by a response."""
    return engagement.north_star_paired(Inputs(spark, data_dir).events)


NORTH_STAR_PAIRED_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
responses AS (
    SELECT user_id, date_trunc('week', event_ts)::DATE AS week_start, EXISTS (
        SELECT 1 FROM clean q WHERE q.event_name = 'ai_query_submitted' AND q.user_id = r.user_id
            AND q.event_ts BETWEEN date_trunc('week', r.event_ts) AND r.event_ts
    ) AS asked
    FROM clean r WHERE event_name = 'ai_response_received'
)
SELECT week_start, count(DISTINCT user_id) AS north_star_wau,
    count(DISTINCT user_id) FILTER (asked) AS paired_wau
FROM responses GROUP BY week_start
"""


def rolling_active_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute exact DAU, trailing 7-day WAU, trailing 30-day MAU and stickiness."""
    return engagement.rolling_active_users(Inputs(spark, data_dir).activity)


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
seen AS (SELECT DISTINCT user_id, event_ts::DATE AS seen_on FROM clean)
SELECT activity_date,
    count(DISTINCT user_id) FILTER (seen_on = activity_date) AS dau,
    count(DISTINCT user_id) FILTER (seen_on > activity_date - 7) AS wau,
    count(DISTINCT user_id) AS mau, 100 * dau / mau AS stickiness_pct
FROM (SELECT DISTINCT seen_on AS activity_date FROM seen)
JOIN seen ON seen_on BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
"""


def growth_accounting(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count new, retained, resurrected and lapsed users per week."""
    return engagement.growth_accounting(Inputs(spark, data_dir).activity)


GROWTH_ACCOUNTING_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_ts)::DATE AS monday,
        min(monday) OVER (PARTITION BY user_id) AS first_monday
    FROM clean
)
SELECT coalesce(present.monday, past.monday + 7) AS week_start,
    count(present.user_id) AS active_users,
    count(*) FILTER (present.monday = present.first_monday) AS new_users,
    count(*) FILTER (present.user_id = past.user_id) AS retained_users,
    count(*) FILTER (present.monday > present.first_monday AND past.user_id IS NULL)
        AS resurrected_users,
    count(*) FILTER (present.user_id IS NULL) AS lapsed_users
FROM weeks present
FULL JOIN weeks past ON past.user_id = present.user_id AND past.monday + 7 = present.monday
GROUP BY week_start
"""


def approx_active_users(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write daily cardinality sketches and use them to estimate active users per period."""
    path = tables.table_path(
        output_dir or create_scratch_folder(spark, "sketches"), "daily_user_sketches"
    )
    sketches_df = sketches.daily_user_sketches(Inputs(spark, data_dir).events)
    files.replace(spark, path, sketches_df.write)
    return sketches.active_users_from_sketches(
        spark.read.schema(sketches_df.schema).parquet(path)
    )


def session_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each session: duration, first and last event, AI usage and a saved-output flag."""
    return journeys.session_summary(Inputs(spark, data_dir).events)


SESSION_SUMMARY_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}
SELECT user_id, session_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1000000 AS duration_seconds,
    list(event_name ORDER BY event_ts, ingest_seq)[1] AS first_event,
    list(event_name ORDER BY event_ts, ingest_seq)[-1] AS last_event,
    count(*) AS n_events, count(*) FILTER (event_name = 'ai_query_submitted') AS ai_queries,
    count(*) FILTER (event_name = 'output_saved') > 0 AS saved_output
FROM clean WHERE session_id IS NOT NULL GROUP BY user_id, session_id
"""


def user_visits(
    spark: SparkSession,
    data_dir: DataDir,
    gap_seconds: int = journeys.VISIT_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each user's events by inactivity gap, ignoring client-supplied session IDs."""
    return journeys.visits(Inputs(spark, data_dir).events, gap_seconds)


USER_VISITS_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
pauses AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
    FROM clean
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_ts)
            AS visit
    FROM pauses
)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS n_events,
    count(*) FILTER (event_name = 'ai_query_submitted') AS ai_queries
FROM numbered GROUP BY user_id, visit
"""


def event_transitions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count transitions between event types within sessions, including session exits."""
    return journeys.event_transitions(Inputs(spark, data_dir).events)


EVENT_TRANSITIONS_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
steps AS (
    SELECT user_id, event_name AS from_event,
        lead(event_name) OVER (PARTITION BY user_id, session_id ORDER BY event_ts, ingest_seq)
            AS to_event
    FROM clean WHERE session_id IS NOT NULL AND event_name IS NOT NULL
)
SELECT from_event, to_event, count(*) AS n_transitions, count(DISTINCT user_id) AS n_users,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share_pct
FROM steps GROUP BY from_event, to_event
"""


def journey_success_chance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the probability of eventually saving an output from each journey state, per arm."""
    inputs = Inputs(spark, data_dir)
    return journeys.journey_success_chance(
        inputs.users, inputs.events, inputs.read(tables.EVENT_KINDS)
    )
