"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import quality, skew
from waymark.reports import sql_fragments as sql
from waymark.reports.inputs import DataDir, Inputs
from waymark.sources import tables


def quality_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Duplicates, missing users, implausible times and events before signup in the raw events."""
    inputs = Inputs(spark, data_dir)
    return quality.quality_report(inputs.users, inputs.raw_events)


QUALITY_REPORT_SQL = f"""
WITH counts AS (
    SELECT count(*) AS total_events,
        count(*) - count(DISTINCT [event_id]) AS duplicate_events,
        count(*) FILTER (e.user_id IS NULL) AS missing_user_ids,
        count(*) FILTER (year(event_ts) NOT BETWEEN 2020 AND 2029) AS invalid_timestamps,
        count(*) FILTER (event_ts < signup_date) AS events_before_signup
    FROM app_events e LEFT JOIN app_users u ON u.user_id = e.user_id
)
SELECT total_events,
    duplicate_events,
    {sql.percent("duplicate_events", "total_events", 3)} AS duplicate_events_pct,
    missing_user_ids,
    {sql.percent("missing_user_ids", "total_events", 3)} AS missing_user_ids_pct,
    invalid_timestamps,
    {sql.percent("invalid_timestamps", "total_events", 3)} AS invalid_timestamps_pct,
    events_before_signup,
    {sql.percent("events_before_signup", "total_events", 3)} AS events_before_signup_pct
FROM counts
"""


def event_consistency(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count clean events with unknown values, group mismatches or bad times, by received date."""
    inputs = Inputs(spark, data_dir)
    return quality.event_consistency(
        inputs.users, inputs.events, inputs.read(tables.EVENT_KINDS)
    )


EVENT_CONSISTENCY_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}
SELECT received_at::DATE AS received_date, count(*) AS n_events,
    count(*) FILTER (u.user_id IS NULL) AS unknown_user,
    count(*) FILTER (k.event_name IS NULL) AS unknown_event_name,
    count(*) FILTER (event_ts < signup_date) AS before_signup,
    count(*) FILTER (event_ts > received_at) AS after_arrival,
    count(*) FILTER (e.experiment_group <> u.experiment_group) AS group_mismatch
FROM clean e
LEFT JOIN app_users u ON u.user_id = e.user_id
LEFT JOIN event_kinds k ON k.event_name = e.event_name
GROUP BY ALL
"""


def impossible_sequences(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find users with an event whose prerequisite is missing or out of order."""
    inputs = Inputs(spark, data_dir)
    return quality.impossible_sequences(inputs.events, inputs.read(tables.EVENT_KINDS))


IMPOSSIBLE_SEQUENCES_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
firsts AS (SELECT user_id, event_name, min(event_ts) AS ts FROM clean GROUP BY ALL)
SELECT f.user_id, f.event_name, k.prerequisite, f.ts AS first_ts, p.ts AS prerequisite_ts,
    CASE WHEN p.ts IS NULL THEN 'missing' ELSE 'out_of_order' END AS problem
FROM firsts f
JOIN event_kinds k ON k.event_name = f.event_name AND k.prerequisite IS NOT NULL
LEFT JOIN firsts p ON p.user_id = f.user_id AND p.event_name = k.prerequisite
WHERE p.ts IS NULL OR p.ts > f.ts
"""


def plan_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find users whose stored plan does not match their subscription events."""
    inputs = Inputs(spark, data_dir)
    return quality.plan_reconciliation(inputs.users, inputs.events)


PLAN_RECONCILIATION_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
last_billing AS (
    SELECT * FROM clean WHERE event_name IN ('subscription_started', 'subscription_cancelled')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, ingest_seq DESC) = 1
)
SELECT user_id, plan,
    CASE WHEN event_name = 'subscription_started' THEN 'pro' ELSE 'free' END AS expected_plan,
    event_name AS last_event_name, event_ts AS last_event_ts
FROM app_users LEFT JOIN last_billing USING (user_id)
WHERE plan IS DISTINCT FROM expected_plan AND plan IS DISTINCT FROM 'enterprise'
"""


def approx_heavy_users(
    spark: SparkSession, data_dir: DataDir, min_share: float = 0.002
) -> DataFrame:
    """Find automated accounts: users who generate at least ``min_share`` of the raw events."""
    return skew.find_heavy_users(Inputs(spark, data_dir).raw_events, min_share)


APPROX_HEAVY_USERS_SQL = """
WITH counts AS (
    SELECT user_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM app_events WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT *, 100 * estimated_rows / total_rows AS share_pct
FROM counts WHERE 500 * estimated_rows >= total_rows
"""


def event_volume_alerts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flag daily volume drops and spikes per event, against the same weekday in prior weeks."""
    inputs = Inputs(spark, data_dir)
    raw_events = inputs.read(tables.EVENTS)
    event_kinds = inputs.read(tables.EVENT_KINDS)
    return quality.event_volume_alerts(raw_events, inputs.events, event_kinds)


EVENT_VOLUME_ALERTS_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
days AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY))
        ::DATE AS received_date
    FROM app_events
),
volumes AS (
    SELECT k.event_name, received_date, count(ingest_seq) AS n_events
    FROM event_kinds k CROSS JOIN days
    LEFT JOIN clean e ON e.event_name = k.event_name AND received_at::DATE = received_date
    GROUP BY ALL
),
compared AS (
    SELECT v.*, CASE WHEN count(*) = 4 THEN median(past.n_events) END AS expected_events
    FROM volumes v LEFT JOIN volumes past ON past.event_name = v.event_name
        AND v.received_date - past.received_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN expected_events IS NULL THEN 'no_history'
        WHEN n_events < 30 AND expected_events < 30 THEN 'too_few'
        WHEN 2 * n_events < expected_events THEN 'drop'
        WHEN n_events > 2 * expected_events THEN 'spike' ELSE 'normal' END AS status
FROM compared
"""
