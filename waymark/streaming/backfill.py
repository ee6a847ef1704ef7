"""Backfill streaming jobs by replaying historical events in arrival order.

This populates a job's tables and state before it goes live. The history is split into several
loads, and the job is restarted before the last one, which also verifies checkpoint recovery.
Each ``stream_*`` function returns the job's table. With an ``output_dir``, the job persists there
and can resume with new files in its ``landing`` folder. Its ``state_partitions`` cannot be changed
afterwards, so size them for live traffic rather than for the backfill.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waymark.reports import sql_fragments as sql
from waymark.reports.engagement import NORTH_STAR_SQL
from waymark.reports.experiments import TESTED_SQL, arm_counts_sql
from waymark.session import map_concurrently
from waymark.sources import files, schemas, tables
from waymark.sources.loads import split_into_loads
from waymark.sources.scratch import create_scratch_folder, temporary_folder
from waymark.streaming import ingest, metrics, revisable
from waymark.streaming.runtime import StreamJob, read_file_stream

N_LOADS = 3
_CLEANING_NEEDS = ("ingest_seq", "event_id", "user_id", "event_ts")

JobChain = Sequence[tuple[StreamJob, DataFrame]]


def replay_loads(
    load_dirs: Sequence[str],
    landing_dir: str,
    chain: JobChain,
    state_partitions: int | None = None,
) -> None:
    """Move each load into ``landing_dir`` in order and wait for the job chain to process them."""
    spark = chain[0][0].spark
    indexed_loads = list(enumerate(load_dirs))
    for run_loads in (indexed_loads[:-1], indexed_loads[-1:]):
        with ExitStack() as exit_stack:
            queries = []
            for job, stream in chain:
                queries.append(job.start(stream, "0 seconds", state_partitions))
                exit_stack.callback(queries[-1].stop)
            for index, load_dir in run_loads:
                files.move(spark, load_dir, f"{landing_dir}/load-{index}")
                queries[0].processAllAvailable()
            for downstream_query in queries[1:]:
                downstream_query.processAllAvailable()


def backfill(
    job: StreamJob,
    raw_events: DataFrame,
    work_dir: str,
    state_partitions: int | None = None,
    n_loads: int = N_LOADS,
) -> None:
    """Replay raw events through a job in arrival order, via ``work_dir/landing``.

    If the job reads clean events, an upstream cleaning job runs in ``work_dir/cleaning``.
    """
    spark = job.spark
    loads = split_into_loads(raw_events, "ingest_seq", n_loads)
    loads_by_path = {
        f"{work_dir}/staged/{index}": load for index, load in enumerate(loads)
    }
    map_concurrently(
        spark, lambda path: loads_by_path[path].write.parquet(path), loads_by_path
    )
    landing_dir = f"{work_dir}/landing"
    raw_stream = read_file_stream(spark, landing_dir, schemas.EVENTS)
    chain = [(job, raw_stream)]
    if job.follows_clean_table:
        cleaning_job = ingest.CleanEvents(spark, f"{work_dir}/cleaning")
        chain = [(cleaning_job, raw_stream), (job, cleaning_job.follow())]
    replay_loads(list(loads_by_path), landing_dir, chain, state_partitions)


def _run_backfill(
    job_factory: Callable[[SparkSession, str], StreamJob],
    raw_events: DataFrame,
    output_dir: str | None,
    state_partitions: int | None,
) -> DataFrame:
    spark = raw_events.sparkSession
    job = job_factory(spark, output_dir or create_scratch_folder(spark, "stream"))
    with (
        nullcontext(output_dir) if output_dir else temporary_folder(spark, "backfill")
    ) as work_dir:
        backfill(job, raw_events, work_dir, state_partitions)
    return job.read()


def _read_raw_events(spark: SparkSession, data_dir: str, *needed: str) -> DataFrame:
    """Read raw events with the cleaning columns plus ``needed``, or all columns if it is empty."""
    raw_events = tables.EVENTS.read(spark, data_dir)
    return raw_events.select(*_CLEANING_NEEDS, *needed) if needed else raw_events


def stream_clean_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Clean events as they arrive and append them to the clean events table exactly once."""
    raw_events = _read_raw_events(spark, data_dir)
    return _run_backfill(ingest.CleanEvents, raw_events, output_dir, state_partitions)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Monitor the data quality of incoming raw events by arrival date."""
    raw_events = _read_raw_events(spark, data_dir, "received_at")
    job_factory = partial(
        ingest.QualityMonitor, users=tables.USERS.read(spark, data_dir)
    )
    return _run_backfill(job_factory, raw_events, output_dir, state_partitions)


STREAM_QUALITY_MONITOR_SQL = """
WITH deliveries AS (
    SELECT *, ingest_seq > min(ingest_seq) OVER (PARTITION BY event_id) AS repeated FROM app_events
)
SELECT received_at::DATE AS received_date, count(*) AS total_events,
    count(*) FILTER (repeated) AS duplicate_events,
    count(*) FILTER (e.user_id IS NULL) AS missing_user_ids,
    count(*) FILTER (year(event_ts) NOT BETWEEN 2020 AND 2029) AS invalid_timestamps,
    count(*) FILTER (event_ts < signup_date) AS events_before_signup
FROM deliveries e LEFT JOIN app_users u ON u.user_id = e.user_id GROUP BY ALL
"""


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally count events, sessions and AI queries per user and day."""
    raw_events = _read_raw_events(spark, data_dir, "event_name", "session_id")
    return _run_backfill(
        metrics.DailyActivity, raw_events, output_dir, state_partitions
    )


def stream_north_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally count distinct users with an AI response per week."""
    raw_events = _read_raw_events(spark, data_dir, "event_name")
    return _run_backfill(metrics.NorthStar, raw_events, output_dir, state_partitions)


STREAM_NORTH_STAR_SQL = f"SELECT week_start, north_star_wau FROM ({NORTH_STAR_SQL})"


def stream_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update each user's milestone flags and AI counts."""
    raw_events = _read_raw_events(spark, data_dir, "event_name")
    job_factory = partial(
        metrics.UserFeatures, users=tables.USERS.read(spark, data_dir)
    )
    return _run_backfill(job_factory, raw_events, output_dir, state_partitions)


def stream_ab_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Monitor the running experiment's funnel per arm, with lift and z-statistic per stage."""
    raw_events = _read_raw_events(spark, data_dir, "event_name")
    job_factory = partial(
        metrics.ExperimentMonitor, users=tables.USERS.read(spark, data_dir)
    )
    return _run_backfill(job_factory, raw_events, output_dir, state_partitions)


STREAM_AB_MONITOR_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.STAGES},
progress AS (
    SELECT stage, experiment_group,
        EXISTS (SELECT 1 FROM clean e WHERE e.user_id = u.user_id AND event_name = stage) AS reached
    FROM stages LEFT JOIN app_users u ON true WHERE stage <> 'signup'
),
counts AS (SELECT stage, {arm_counts_sql("reached")} FROM progress GROUP BY stage), {TESTED_SQL}
SELECT stage, n_control, n_treatment, k1 AS reached_control, k2 AS reached_treatment,
    absolute_lift_pp, z_stat
FROM tested
"""


def stream_ai_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Track AI cost over sliding 24-hour windows, routing late queries to a separate table."""
    raw_events = _read_raw_events(spark, data_dir)
    return _run_backfill(metrics.AiSpend, raw_events, output_dir, state_partitions)


STREAM_AI_SPEND_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
windows AS (
    SELECT user_id,
        time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(6 * unnest(range(4))) AS window_start
    FROM clean
    WHERE event_name = 'ai_query_submitted' AND received_at <= event_ts + INTERVAL 72 HOUR
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS ai_queries,
    count(DISTINCT user_id) AS n_users, (0.012 * count(*))::DOUBLE AS ai_cost_usd
FROM windows GROUP BY window_start
"""


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Sessionize incoming events into visits, which end after 30 minutes of inactivity."""
    raw_events = _read_raw_events(spark, data_dir, "event_name")
    return _run_backfill(revisable.Visits, raw_events, output_dir, state_partitions)


def stream_unanswered_queries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Raise an alert for every AI query that gets no response within a minute."""
    raw_events = _read_raw_events(spark, data_dir, "event_name", "session_id")
    return _run_backfill(
        revisable.UnansweredQueries, raw_events, output_dir, state_partitions
    )


STREAM_UNANSWERED_QUERIES_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}
SELECT ingest_seq, user_id, session_id, event_ts AS query_ts
FROM clean q WHERE event_name = 'ai_query_submitted' AND NOT EXISTS (
    SELECT 1 FROM clean r
    WHERE r.event_name = 'ai_response_received' AND r.user_id = q.user_id
        AND r.session_id = q.session_id
        AND r.event_ts BETWEEN q.event_ts AND q.event_ts + INTERVAL 60 SECOND
)
"""
