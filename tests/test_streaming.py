"""Micro-batch tests for the streaming jobs: late events, restarts and batch replays."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    parse_timestamp,
    collect_column,
    make_event,
    make_events_df,
    user,
    make_users_df,
    write_raw_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from waymark.reports.engagement import USER_VISITS_SQL
from waymark.reports.inputs import Inputs
from waymark.sources import schemas
from waymark.sources.scratch import materialize
from waymark.streaming import ingest, metrics, revisable
from waymark.streaming.backfill import STREAM_UNANSWERED_QUERIES_SQL, stream_north_star
from waymark.streaming.live import run_stream
from waymark.streaming.runtime import StreamJob, read_file_stream

_file_counter = count()


def feed(job: StreamJob, *events: dict) -> int:
    """Write one landing file, run the job until it catches up and return the input row count."""
    landing_dir = Path(job.folder) / "landing"
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schemas.EVENTS, events),
        landing_dir / f"{next(_file_counter)}.parquet",
    )
    stream = read_file_stream(job.spark, str(landing_dir), schemas.EVENTS)
    query = job.start(stream, state_partitions=2)
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def feed_and_crash(job: StreamJob, *events: dict, after_storing: bool = True) -> None:
    """Run :func:`feed`, but fail the job before Spark commits the batch."""
    original_store = job.store

    def failing_store(updates, batch_id):
        if after_storing:
            original_store(updates, batch_id)
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "store", failing_store)
        feed(job, *events)


@pytest.mark.parametrize("after_storing", [False, True])
def test_cleaning_appends_exactly_once_across_a_crash(spark, tmp_path, after_storing):
    job = ingest.CleanEvents(spark, str(tmp_path))
    original = make_event("first", event_id="x")
    duplicate = make_event("copy", event_id="x")
    invalid = make_event(None, event_id="y")
    future_dated = make_event("ahead", moment="2029-12-31")
    feed_and_crash(
        job, duplicate, original, invalid, future_dated, after_storing=after_storing
    )
    feed(
        job,
        original,
        make_event("revived", event_id="y"),
        make_event("late", moment="2020-01-01"),
    )
    assert collect_column(job.read(), "user_id") == ["ahead", "first", "late"]


def test_cleaning_scans_batch_once_without_caching(spark, tmp_path, monkeypatch):
    def spy_write(df, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, batch_id)

    job = ingest.CleanEvents(spark, str(tmp_path))
    plans, original_write = [], job.table.write
    monkeypatch.setattr(job.table, "write", spy_write)
    feed(job, make_event("first", event_id="x"), make_event("copy", event_id="x"))
    [plan] = plans
    assert "InMemoryTableScan" not in plan
    assert plan.count("Scan ExistingRDD") == plan.count("Exchange") == 1
    assert collect_column(job.read(), "user_id") == ["first"]


def test_cleaning_writes_small_batch_to_single_file(spark, tmp_path):
    job = ingest.CleanEvents(spark, str(tmp_path))
    feed(job, *[make_event("a", ingest_seq=i) for i in range(50)])
    assert collect_column(
        job.read().groupBy("_metadata.file_path").count(), "count"
    ) == [50]


def test_cleaning_handles_null_keys_duplicate_rows_and_empty_batches(spark, tmp_path):
    job = ingest.CleanEvents(spark, str(tmp_path))
    duplicate = make_event("doubled")
    null_id_event = make_event("bare", None, event_id=None, session_id=None)
    feed(
        job,
        duplicate,
        duplicate,
        null_id_event,
        make_event("unnumbered", ingest_seq=None),
        make_event("a", moment=None),
    )
    feed(job)
    feed(
        job,
        duplicate,
        make_event("second without id", event_id=None),
        empty_id_event := make_event("", event_id=""),
    )
    expected = make_events_df(
        spark, [duplicate, duplicate, null_id_event, empty_id_event]
    )
    assert_same_rows(job.read().collect(), expected.collect())


def test_daily_counts_are_idempotent_on_batch_replay(spark, tmp_path):
    job = metrics.DailyActivity(spark, str(tmp_path))
    feed_and_crash(job, make_event("a", "ai_query_submitted"))
    assert job.read().first()[2:] == (1, 1, 1)
    feed(job, make_event("a"), make_event("a", session_id="other", event_id=None))
    assert job.read().first()[2:] == (2, 2, 1)


def test_experiment_monitor_counts_each_user_once(spark, tmp_path):
    arms = {"a": "control", "b": "treatment", "c": "treatment"}
    users = make_users_df(
        spark, [user(user_id, experiment_group=arm) for user_id, arm in arms.items()]
    )
    job = metrics.ExperimentMonitor(spark, str(tmp_path), users)
    feed_and_crash(job, make_event("b", "output_saved"))
    feed(job, make_event("b", "output_saved"), make_event("stranger", "output_saved"))
    assert job.read().filter("stage = 'output_saved'").first()[1:] == (
        1,
        2,
        0,
        1,
        50.0,
        0.866,
    )


def test_experiment_monitor_ignores_new_signups_after_restart(spark, tmp_path):
    def make_monitor(treatment_ids: str):
        arms = {"a": "control"} | dict.fromkeys(treatment_ids, "treatment")
        users = make_users_df(
            spark,
            [user(user_id, experiment_group=arm) for user_id, arm in arms.items()],
        )
        return metrics.ExperimentMonitor(spark, str(tmp_path), users)

    feed(make_monitor("b"), make_event("b", "output_saved"))
    feed(
        job := make_monitor("bcd"),
        make_event("c", "output_saved"),
        make_event("d", "output_saved"),
    )
    assert job.read().filter("stage = 'output_saved'").first()[1:] == (
        1,
        1,
        0,
        1,
        100.0,
        1.414,
    )


@pytest.fixture(params=["sharp", "saturated"])
def user_filter(request, monkeypatch) -> None:
    """Run with the default per-batch user filter and with a saturated one that matches everyone."""
    if request.param == "saturated":
        monkeypatch.setattr(revisable, "probably_among", lambda df, *_: df)


def test_late_events_merge_and_extend_visits(spark, tmp_path, user_filter):
    job = revisable.Visits(spark, str(tmp_path))
    other_user_event = make_event("b", moment="2025-01-02 00:00")
    feed(
        job,
        make_event("a", moment="2025-01-02 00:10"),
        make_event("a", moment="2025-01-02 01:10"),
        other_user_event,
    )
    assert job.read().count() == 3
    feed_and_crash(job, make_event("a", moment="2025-01-02 00:40"))
    feed(job, make_event("a", "ai_query_submitted", "2025-01-01 23:40"))
    assert sorted(job.read().collect()) == [
        (
            "a",
            parse_timestamp("2025-01-01 23:40"),
            parse_timestamp("2025-01-02 01:10"),
            4,
            1,
        ),
        (
            "b",
            parse_timestamp("2025-01-02 00:00"),
            parse_timestamp("2025-01-02 00:00"),
            1,
            0,
        ),
    ]


def test_visits_derive_affected_days_and_users_from_aggregated_spans(
    spark, tmp_path, monkeypatch
):
    def spy_periods(df, margin):
        row_counts.append(df.count())
        return touched_periods(df, margin)

    def spy_filter(df, lookup_df, keys):
        row_counts.append(lookup_df.count())
        return probably_among(df, lookup_df, keys)

    row_counts = []
    touched_periods = revisable.touched_periods
    probably_among = revisable.probably_among
    monkeypatch.setattr(revisable, "touched_periods", spy_periods)
    monkeypatch.setattr(revisable, "probably_among", spy_filter)
    job = revisable.Visits(spark, str(tmp_path))
    for _ in range(2):
        assert feed(job, *[make_event("a") for _ in range(100)]) == 100
    assert row_counts == [2, 1]
    assert collect_column(job.read(), "n_events") == [200]


def test_visits_handle_nulls_duplicate_rows_and_empty_batches_across_midnight(
    spark, tmp_path
):
    job = revisable.Visits(spark, str(tmp_path))
    feed(job)
    feed(job, make_event("a", None, "2025-01-02 00:20", event_id=None, session_id=None))
    feed(job)
    duplicate = make_event("a", "ai_query_submitted", "2025-01-01 23:50")
    feed(job, make_event("a", moment="2025-01-01 23:30"), duplicate, duplicate)
    assert job.read().collect() == [
        (
            "a",
            parse_timestamp("2025-01-01 23:30"),
            parse_timestamp("2025-01-02 00:20"),
            4,
            2,
        )
    ]


def test_responses_match_queries_regardless_of_arrival_order(
    spark, tmp_path, user_filter
):
    def make_query(user_id):
        return make_event(user_id, "ai_query_submitted", "2025-01-01 23:59:30")

    def make_response(user_id):
        return make_event(user_id, "ai_response_received", "2025-01-02 00:00:30")

    job = revisable.UnansweredQueries(spark, str(tmp_path))
    feed(job, make_response("early"))
    feed_and_crash(job, make_query("early"), make_query("late"), make_query("never"))
    assert collect_column(job.read(), "user_id") == ["late", "never"]
    feed(job, make_response("late"))
    assert collect_column(job.read(), "user_id") == ["never"]


@pytest.mark.parametrize(
    ("make_job", "statement"),
    [
        (revisable.Visits, USER_VISITS_SQL),
        (revisable.UnansweredQueries, STREAM_UNANSWERED_QUERIES_SQL),
    ],
    ids=["visits", "alerts"],
)
def test_output_is_independent_of_batching_and_snapshot_interval(
    spark, awkward_dir, tmp_path, make_job, statement
):
    job = make_job(spark, str(tmp_path))
    job.table.snapshot_every = 3
    events = materialize(Inputs(spark, awkward_dir).events)
    for batch_id in range(7):
        job.store(
            job.transform(events.filter(f"pmod(hash(ingest_seq), 7) = {batch_id}")),
            batch_id,
        )
    assert_matches_sql(job.read(), awkward_dir, statement)


def test_query_beyond_allowed_lateness_is_routed_to_late_table(spark, tmp_path):
    def make_query(user_id, received_at):
        return make_event(
            user_id,
            "ai_query_submitted",
            "2025-01-01 06:00",
            received_at=parse_timestamp(received_at),
        )

    job = metrics.AiSpend(spark, str(tmp_path))
    feed(
        job,
        make_query("in time", "2025-01-04 06:00:00"),
        make_query("too late", "2025-01-04 06:00:01"),
    )
    assert collect_column(job.late.read(), "user_id") == ["too late"]
    assert [start.hour for start in collect_column(job.read(), "window_start")] == [
        12,
        18,
        0,
        6,
    ]
    assert {row[2:] for row in job.read().collect()} == {(1, 1, 0.012)}


def test_live_stream_resumes_from_backfill_checkpoint(spark, tmp_path):
    def make_response(user_id, **overrides):
        return make_event(user_id, "ai_response_received", **overrides)

    historical_events = [
        make_response("a", event_id="old"),
        make_response("b"),
        make_response("a"),
    ]
    output_dir = tmp_path / "north_star"
    raw_dir = write_raw_tables(tmp_path / "raw", app_events=historical_events)
    stream_north_star(spark, raw_dir, str(output_dir), state_partitions=3)
    assert len(list(output_dir.glob("_checkpoint/state/0/[0-9]*"))) == 3
    new_events = [
        make_response("copy", event_id="old"),
        make_response("a"),
        make_response("c"),
    ]
    pq.write_table(
        make_arrow_table(schemas.EVENTS, new_events),
        output_dir / "landing" / "news.parquet",
    )
    run_stream(spark, "clean_events", f"{output_dir}/landing", f"{output_dir}/cleaning")
    weekly_df = run_stream(
        spark, "north_star", f"{output_dir}/cleaning/clean_events", str(output_dir)
    )
    assert collect_column(weekly_df, "north_star_wau") == [3]


def test_each_csv_file_is_ingested_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for filename in ("first.csv", "second.csv"):
        # The second line is deliberately malformed.
        (landing_dir / filename).write_text(
            "e,u,2025-01-01 10:00:00,n,s,p,f,g\ne,u,20\n"
        )
        summary = run_stream(spark, "csv_ingest", str(landing_dir), output_dir)
    assert [row[:4] for row in sorted(summary.collect())] == [
        ("first.csv", 1, 1, 0),
        ("second.csv", 1, 1, 0),
    ]
    assert (
        collect_column(
            ingest.CsvIngest(spark, output_dir).quarantine.read(), "line_text"
        )
        == ["e,u,20"] * 2
    )
