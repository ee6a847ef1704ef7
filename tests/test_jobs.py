"""Tests for batch job overwrites, failure recovery and idempotency."""

import json
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import month, raise_error

from tests.builders import (
    parse_timestamp,
    make_large_events,
    collect_column,
    make_event,
    make_events_df,
    make_df,
    user,
    make_users_df,
    write_raw_tables,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    count_shuffled_bytes,
    get_scanned_paths,
    count_scanned_rows,
    count_shuffled_rows,
    sql_rows,
)
from waymark.plans import csv_etl, etl, export, publish, quarantine, refresh, sql_pack
from waymark.plans.incremental import IncrementalTables, incremental_event_merge
from waymark.plans.user_merge import CanonicalUsers
from waymark.reports import funnels, kpis, processed, quality
from waymark.reports.inputs import Inputs
from waymark.sources import csv_exports, files, schemas, tables
from waymark.sources.batch_tables import AppendTable, UpsertTable
from waymark.sources.key_ledger import KeyLedger

# Large enough that full rows far exceed the size of 1,000 event IDs and hashes, which may be shuffled.
LARGE_PAYLOAD_BYTES = 5_000_000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def as_if_large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture
def tiny_dir(tmp_path) -> str:
    events = [make_event("a", "onboarding_completed", "2021-05-05")]
    return write_raw_tables(tmp_path / "tiny", app_users=[user("a")], app_events=events)


@pytest.fixture
def bulky_dir(tmp_path) -> str:
    originals = make_large_events(1000, LARGE_PAYLOAD_BYTES)
    duplicates = [
        make_event("a", "output_saved", event_id=event["event_id"])
        for event in originals[:10]
    ]
    return write_raw_tables(
        tmp_path / "bulky", app_users=[user("a")], app_events=duplicates + originals
    )


@pytest.fixture
def cleaning_shuffles(monkeypatch) -> list[int]:
    def spy_writer(events_df):
        shuffled_bytes.append(count_shuffled_bytes(events_df))
        return etl.clean_events_writer(events_df)

    shuffled_bytes = []
    monkeypatch.setattr(refresh, "clean_events_writer", spy_writer)
    return shuffled_bytes


def test_etl_writes_three_tables_and_overwrites_on_rerun(
    spark, awkward_dir, tiny_dir, tmp_path
):
    output_dir = str(tmp_path / "processed")
    etl.etl_processed_tables(spark, awkward_dir, output_dir)
    sql_by_table = {
        tables.CLEAN_EVENTS: processed.CLEAN_EVENTS_SQL,
        tables.DAILY_ACTIVITY: processed.USER_DAILY_ACTIVITY_SQL,
        tables.USER_FEATURES: processed.USER_FEATURES_SQL,
    }
    for table, statement in sql_by_table.items():
        assert_matches_sql(
            table.read(spark, output_dir).drop(tables.EVENT_MONTH),
            awkward_dir,
            statement,
        )
    assert collect_column(
        etl.etl_processed_tables(spark, tiny_dir, output_dir), "rows_written"
    ) == [1, 1, 1]


def test_failed_etl_run_preserves_existing_tables(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path / "processed")
    users_df, events_df = (
        table.read(spark, tiny_dir) for table in (tables.USERS, tables.EVENTS)
    )
    etl.write_processed_tables(users_df, events_df, output_dir)
    failing_users_df = users_df.withColumn("plan", raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        etl.write_processed_tables(failing_users_df, events_df.limit(0), output_dir)
    assert sum(collect_column(funnels.funnel(spark, output_dir), "users_reached")) == 2


def test_reports_reject_partially_committed_tables(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def fail_on_features_move(spark, source, target):
        if "user_features" in target:
            raise ConnectionError
        original_move(spark, source, target)

    output_dir = str(tmp_path / "processed")
    original_move = files.move
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "move", fail_on_features_move)
        etl.etl_processed_tables(spark, tiny_dir, output_dir)
    with pytest.raises(tables.MissingInputError, match="running or has failed"):
        funnels.funnel(spark, output_dir)
    etl.etl_processed_tables(spark, tiny_dir, output_dir)
    assert funnels.funnel(spark, output_dir).first().users_reached == 1


def test_clean_events_layout_enables_data_skipping_by_event_name(spark, tmp_path):
    events_df = spark.range(0, 400_000, numPartitions=1).selectExpr(
        "timestamp_ntz'2025-01-01' AS event_ts", "string(id % 20) AS event_name"
    )
    etl.clean_events_writer(events_df).parquet(tables.CLEAN_EVENTS.path(str(tmp_path)))
    filtered_df = tables.CLEAN_EVENTS.read(spark, str(tmp_path)).filter(
        "event_name = '7'"
    )
    assert len(filtered_df.collect()) == 20_000
    assert count_scanned_rows(filtered_df) <= 40_000


def test_etl_does_not_overwrite_unrelated_files(spark, tiny_dir, tmp_path):
    unrelated_file = Path(tables.CLEAN_EVENTS.path(str(tmp_path)))
    unrelated_file.write_text("somebody else's file")
    with pytest.raises(FileExistsError):
        etl.etl_processed_tables(spark, tiny_dir, str(tmp_path))
    assert unrelated_file.read_text() == "somebody else's file"


def test_etl_from_csv_files(spark, tmp_path):
    # Synthetic CSV exports, each with a duplicate key and a malformed line.
    users = [
        ",".join(schemas.USER_COLUMNS),
        "a,2025-01-01,NA,,,,,",
        "a,2025-02-02,US,,,,,",
        "b,soon,,,,,,",
    ]
    events = [
        ",".join(csv_exports.EVENT_HEADER),
        "1,a,2025-01-01 10:00:00,onboarding_completed,s,,,",
        "1,a,2025-01-01 10:00:00,subscription_started,s,,,",
        "2,a,2025-01-01 10:0",
    ]
    for name, lines in (("users.csv", users), ("events.csv", events)):
        (tmp_path / name).write_text("\n".join(lines))
    output_dir = str(tmp_path / "processed")
    paths = (str(tmp_path / name) for name in ("users.csv", "events.csv"))
    [row] = csv_etl.etl_from_csv_files(spark, *paths, output_dir).collect()
    assert (row.user_id, row.country, row.activated, row.subscribed) == (
        "a",
        "NA",
        True,
        False,
    )
    rejected_df = spark.read.parquet(tables.table_path(output_dir, "rejected_lines"))
    assert_same_rows(
        rejected_df.select("file_name", "line_text", "reason").collect(),
        [("users.csv", users[3], "bad_date"), ("events.csv", events[3], "bad_fields")],
    )
    assert collect_column(
        funnels.funnel(spark, output_dir), "users_reached", "stage_order"
    ) == [1, 0, 1, 0, 0, 0]


def test_quarantine_stores_full_rows(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        app_events=[make_event(None, properties="{}"), make_event("a")],
    )
    quarantine.rejected_events(spark, raw_dir, str(tmp_path))
    [row] = spark.read.parquet(
        tables.table_path(str(tmp_path), "rejected_events")
    ).collect()
    assert (row.properties, row.reason) == ("{}", "missing_user_id")


def test_missing_input_error_names_table_and_producer(spark, tmp_path):
    with pytest.raises(tables.MissingInputError, match="app_users.*account export"):
        refresh.refresh(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(tables.MissingInputError, match="user_features.*ETL job"):
        tables.USER_FEATURES.read(spark, str(tmp_path))


def test_refresh_writes_events_compactly_without_shuffling_full_rows(
    as_if_large, bulky_dir, cleaning_shuffles, tmp_path
):
    output_dir = str(tmp_path / "refreshed")
    outputs_df = refresh.refresh(as_if_large, bulky_dir, output_dir, [])
    assert collect_column(
        outputs_df.filter("output_name = 'clean_events'"), "n_rows"
    ) == [1000]
    assert 0 < sum(cleaning_shuffles) < LARGE_PAYLOAD_BYTES / 10
    part_files = Path(tables.CLEAN_EVENTS.path(output_dir)).rglob("part-*.parquet")
    assert (
        LARGE_PAYLOAD_BYTES
        < sum(part.stat().st_size for part in part_files)
        < 1.5 * LARGE_PAYLOAD_BYTES
    )


def test_refresh_handles_empty_tables(spark, empty_dir, tmp_path):
    outputs_df = refresh.refresh(spark, empty_dir, str(tmp_path), [funnels.funnel])
    assert collect_column(outputs_df, "n_rows") == [0, 0, 0, 1, 6]


def test_refresh_resumes_after_partial_failure(spark, awkward_dir, tmp_path):
    def kpi_summary(session, data_dir):
        return kpis.kpi_summary(session, data_dir).withColumn(
            "dau_avg", raise_error("lost").cast("int")
        )

    output_dir = str(tmp_path)
    with pytest.raises(Exception, match="lost"):
        refresh.refresh(spark, awkward_dir, output_dir, [funnels.funnel, kpi_summary])
    retry_df = refresh.refresh(
        spark, awkward_dir, output_dir, [funnels.funnel, kpis.kpi_summary]
    )
    assert collect_column(retry_df.filter("NOT reused"), "output_name") == [
        "kpi_summary"
    ]
    statements = {
        "funnel": funnels.FUNNEL_SQL,
        "kpi_summary": kpis.KPI_SUMMARY_SQL,
        "quality_report": quality.QUALITY_REPORT_SQL,
    }
    for name, statement in statements.items():
        assert_matches_sql(
            spark.read.parquet(tables.table_path(output_dir, name)),
            awkward_dir,
            statement,
        )


def read_json_records(directory: Path) -> list[dict]:
    lines = [
        line
        for part in sorted(directory.glob("*.json"))
        for line in part.read_text().splitlines()
    ]
    return [json.loads(line, parse_constant=pytest.fail) for line in lines]


def test_all_served_reports_round_trip_through_json(spark, awkward_dir, tmp_path):
    checks = export.report_json_export(spark, awkward_dir, str(tmp_path)).collect()
    assert len(checks) == 12
    for name, n_records, n_different in checks:
        assert (n_records, n_different) == (len(read_json_records(tmp_path / name)), 0)
    week = read_json_records(tmp_path / "north_star")[0]
    assert week["week_start"] == week["week_label"][:10] and isinstance(
        week["north_star_wau"], int
    )


def test_export_from_raw_tables_does_not_shuffle_full_rows(
    as_if_large, bulky_dir, cleaning_shuffles, tmp_path
):
    checks_df = export.report_json_export(
        as_if_large, bulky_dir, str(tmp_path), [funnels.funnel]
    )
    assert checks_df.collect() == [("funnel", 6, 0)]
    assert (
        sum(
            record["users_reached"] for record in read_json_records(tmp_path / "funnel")
        )
        == 1
    )
    assert 0 < sum(cleaning_shuffles) < LARGE_PAYLOAD_BYTES / 10


@pytest.mark.parametrize(("split", "files_per_task"), [(None, 2), ("1g", 2), ("1m", 1)])
def test_export_sorts_events_in_small_splits_and_restores_session_config(
    as_if_large, tiny_dir, tmp_path, split, files_per_task
):
    def events_per_file(session, data_dir):
        return (
            tables.CLEAN_EVENTS.read(session, data_dir)
            .groupBy("_metadata.file_path")
            .count()
        )

    raw_dir = str(tmp_path / "raw")
    tables.USERS.read(as_if_large, tiny_dir).write.parquet(tables.USERS.path(raw_dir))
    events_df = make_events_df(
        as_if_large, [make_event("a") for _ in range(6)]
    ).coalesce(1)
    events_df.write.option("maxRecordsPerFile", 1).parquet(tables.EVENTS.path(raw_dir))
    # Give each single-event file a 16 MB open cost and allow all six to fit in one task.
    as_if_large.conf.set("spark.sql.files.openCostInBytes", "16m")
    as_if_large.conf.set("spark.sql.files.minPartitionNum", 1)
    if split:
        as_if_large.conf.set(MAX_PARTITION_BYTES_KEY, split)
    export.report_json_export(as_if_large, raw_dir, str(tmp_path), [events_per_file])
    row_counts = [
        record["count"] for record in read_json_records(tmp_path / "events_per_file")
    ]
    assert row_counts == [files_per_task] * (6 // files_per_task)
    assert as_if_large.conf.get(MAX_PARTITION_BYTES_KEY, None) == split


def test_failed_event_write_restores_max_partition_bytes(
    as_if_large, tiny_dir, tmp_path
):
    as_if_large.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    users_df, events_df = (
        table.read(as_if_large, tiny_dir) for table in (tables.USERS, tables.EVENTS)
    )
    failing_events_df = events_df.withColumn(
        "platform", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        etl.write_processed_tables(
            users_df, failing_events_df, str(tmp_path / "processed")
        )
    assert as_if_large.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


@pytest.mark.parametrize(
    "job", [refresh.ensure_processed_tables, etl.etl_processed_tables]
)
def test_daily_activity_is_clustered_by_user(as_if_large, tmp_path, job):
    events = [
        make_event(user_id, moment=f"2025-01-{day:02}")
        for day in range(1, 21)
        for user_id in "abcde"
    ]
    output_dir = str(tmp_path / "processed")
    job(as_if_large, write_raw_tables(tmp_path / "raw", app_events=events), output_dir)
    daily_df = tables.DAILY_ACTIVITY.read(as_if_large, output_dir)
    assert (
        collect_column(
            daily_df.groupBy("user_id", "_metadata.file_path").count(), "count"
        )
        == [20] * 5
    )


def test_export_overwrites_previous_output_and_writes_valid_json_numbers(
    spark, tmp_path
):
    path = tmp_path / "report"
    for values in ([1.5, 2.5, 3.5, 4.5], [float("nan"), float("-inf"), None], []):
        check_df = export.export_json(
            make_df(spark, "x double", [(value,) for value in values]), str(path)
        )
        assert tuple(check_df.first()) == (len(values), 0)
        assert all(
            isinstance(record["x"], float | None) for record in read_json_records(path)
        )


def test_republishing_overwrites_tables(spark, awkward_dir, tiny_dir, tmp_path):
    for data_dir in (awkward_dir, tiny_dir):
        counts_df = publish.sql_tables_load(
            spark, data_dir, str(tmp_path / "a b"), "republished"
        )
    assert collect_column(counts_df, "n_rows") == [1, 1, 1, 1]
    assert spark.sql("SELECT activated FROM republished.user_features").collect() == [
        (True,)
    ]


def test_failed_load_preserves_published_tables(
    spark, awkward_dir, tiny_dir, tmp_path, monkeypatch
):
    def failing_daily_activity(events_df):
        return events_df.select(
            raise_error("the disk is full").cast("string").alias("user_id")
        )

    published = publish.publish_tables(
        Inputs(spark, tiny_dir), str(tmp_path), "interrupted"
    )
    monkeypatch.setattr(publish.features, "user_daily_activity", failing_daily_activity)
    with pytest.raises(Exception, match="the disk is full"):
        publish.publish_tables(Inputs(spark, awkward_dir), str(tmp_path), "interrupted")
    assert [spark.table(name).count() for name in published.values()] == [1, 1, 1, 1]


def test_publishing_does_not_overwrite_existing_managed_table(
    spark, tiny_dir, tmp_path
):
    spark.sql("CREATE SCHEMA occupied")
    spark.range(3).write.saveAsTable("occupied.users")
    with pytest.raises(FileExistsError, match="occupied.users"):
        publish.sql_tables_load(spark, tiny_dir, str(tmp_path), "occupied")
    assert spark.table("occupied.users").count() == 3


def test_sql_pack_runs_against_published_tables(spark, awkward_dir, tmp_path):
    custom_sql_file = tmp_path / "own.sql"
    custom_sql_file.write_text(
        "SELECT DISTINCT activated FROM IDENTIFIER(:user_features)"
    )
    row_counts = {
        f"sql_{name}": len(
            sql_rows(awkward_dir, getattr(sql_pack, f"SQL_{name.upper()}_SQL"))
        )
        for name in sql_pack.PACK
    }
    row_counts["own"] = 2
    assert sql_pack.sql_pack_run(
        spark, awkward_dir, sql_files=[str(custom_sql_file)]
    ).collect() == [
        (i, label, "ok", n_rows, min(n_rows, 15), None)
        for i, (label, n_rows) in enumerate(row_counts.items(), 1)
    ]


@pytest.mark.parametrize(
    ("hours", "expected"),
    [
        ([5], (1, 5.0, None, 5.0)),
        ([-3, 100], (2, 48.5, -3.0, 48.5)),
        ([1, 50, 300], (3, 117.0, 1.0, 50.0)),
        ([-0.005, -0.005, 0.5, 0.75], (4, 0.31, -0.01, 0.25)),
    ],
)
def test_median_time_to_activation_across_hour_buckets(
    spark, tmp_path, hours, expected
):
    timestamps = [
        parse_timestamp("2025-01-01") + timedelta(hours=offset) for offset in hours
    ]
    events = [
        make_event("a", "onboarding_completed", event_ts) for event_ts in timestamps
    ]
    raw_dir = write_raw_tables(tmp_path, app_users=[user("a")], app_events=events)
    assert tuple(sql_pack.sql_time_to_activation(spark, raw_dir).first()) == expected


def test_run_statements_continues_after_failure(spark, caplog):
    caplog.set_level("INFO", sql_pack.__name__)
    statements = [
        ("misspelt", "SELEC 1"),
        ("unknown table", "SELECT * FROM nowhere"),
        ("fails while running", "SELECT raise_error('boom') FROM IDENTIFIER(:numbers)"),
        ("fine", "SELECT * FROM IDENTIFIER(:numbers)"),
    ]
    published = publish.publish_views({"numbers": spark.range(20)}, "test")
    results = sql_pack.run_statements(spark, statements, published).collect()
    assert [row[2:5] for row in results] == [
        *[("error", None, None)] * 3,
        ("ok", 20, 15),
    ]
    assert "nowhere" in results[1].error_message and "boom" in results[2].error_message
    assert caplog.messages[-1].splitlines() == [
        "fine: 20 rows",
        "id",
        *map(str, range(15)),
    ]


def test_incremental_merge_matches_batch_tables(spark, awkward_dir, tmp_path):
    incremental_event_merge(spark, awkward_dir, str(tmp_path), n_loads=2)
    store = IncrementalTables(spark, str(tmp_path))
    assert_matches_sql(store.clean_events(), awkward_dir, processed.CLEAN_EVENTS_SQL)
    assert_matches_sql(store.user_features(), awkward_dir, processed.USER_FEATURES_SQL)
    assert_matches_sql(
        funnels.funnel(spark, str(tmp_path)), awkward_dir, funnels.FUNNEL_SQL
    )


def test_small_load_does_not_shuffle_or_sort_full_history(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    store = IncrementalTables(session, str(tmp_path))
    user_ids = list(map(str, range(5000)))
    query_events = [
        make_event(user_id, "ai_query_submitted") for user_id in (*user_ids, "1", "2")
    ]
    store.merge(
        make_users_df(session, map(user, user_ids)),
        make_events_df(session, query_events[:-2]),
    )

    def spy_write(table, df, batch):
        shuffled_rows.append(count_shuffled_rows(df))
        original_write(table, df, batch)

    def spy_unseen(ledger, df, key):
        result = original_unseen(ledger, df, key)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert re.search(
            r"Sort \[entry.*\n.*BroadcastHashJoin.*filter_word.*LeftSemi", plan
        )
        shuffled_rows.append(count_shuffled_rows(result))
        return result

    shuffled_rows = []
    original_write = UpsertTable.write
    original_unseen = KeyLedger.unseen
    monkeypatch.setattr(UpsertTable, "write", spy_write)
    monkeypatch.setattr(KeyLedger, "unseen", spy_unseen)
    store.merge(
        make_users_df(session, [user("3", plan="pro")]),
        make_events_df(session, query_events[-3:]),
    )
    assert len(shuffled_rows) == 3 and 0 < min(shuffled_rows) <= max(shuffled_rows) < 30
    changed_df = store.user_features().filter("ai_query_count != 1 OR plan IS NOT NULL")
    assert (
        collect_column(changed_df, "user_id") == ["1", "2", "3"]
        and store.user_features().count() == 5000
    )


def test_new_and_replayed_loads_do_not_shuffle_full_rows(
    as_if_large, tmp_path, monkeypatch
):
    def spy_write(table, df, batch):
        shuffled_bytes.append(count_shuffled_bytes(df))
        original_write(table, df, batch)

    shuffled_bytes = []
    original_write = AppendTable.write
    monkeypatch.setattr(AppendTable, "write", spy_write)
    originals = [
        *make_large_events(1000, LARGE_PAYLOAD_BYTES),
        make_event("a", event_id=None),
        make_event("a", event_id=""),
    ]
    duplicates = [
        make_event("b", event_id=event["event_id"]) for event in originals[-10:]
    ]
    store = IncrementalTables(as_if_large, str(tmp_path))
    for _ in range(2):
        store.merge(
            make_users_df(as_if_large, []),
            make_events_df(as_if_large, duplicates + originals),
        )
    assert 0 < sum(shuffled_bytes) < LARGE_PAYLOAD_BYTES / 10
    assert collect_column(store.clean_events(), "ingest_seq") == [
        row["ingest_seq"] for row in originals
    ]


def test_merge_builds_filters_without_redundant_scans(
    as_if_large, tmp_path, monkeypatch
):
    def track_scans(action):
        def wrapper(df):
            scanned_paths.extend(get_scanned_paths(df))
            return action(df)

        return wrapper

    def merge_and_count_scans(name):
        events = [
            make_event("a", "ai_query_submitted", event_id=event_id)
            for event_id in ("x", name, name)
        ]
        load_dir = write_raw_tables(
            tmp_path / name, app_users=[user("a")], app_events=events
        )
        scanned_paths.clear()
        store.merge(
            *(
                table.read(as_if_large, load_dir)
                for table in (tables.USERS, tables.EVENTS)
            )
        )
        sources = {
            "load": "app_events",
            "ledger": "event_ids",
            "new": "first_deliveries/batch=",
        }
        return {
            source: sum(part in path for path in scanned_paths)
            for source, part in sources.items()
        }

    scanned_paths = []
    df_class = type(as_if_large.range(0))
    monkeypatch.setattr(df_class, "checkpoint", track_scans(df_class.checkpoint))
    monkeypatch.setattr(df_class, "collect", track_scans(df_class.collect))
    monkeypatch.setattr(df_class, "write", property(track_scans(df_class.write.fget)))
    store = IncrementalTables(as_if_large, str(tmp_path / "merged"))
    assert merge_and_count_scans("first") == {"load": 5, "ledger": 0, "new": 2}
    assert merge_and_count_scans("second") == {"load": 6, "ledger": 2, "new": 4}


def test_merge_matches_batch_tables_for_missing_values_and_empty_loads(spark, tmp_path):
    def make_query(user_id, **columns):
        return make_event(user_id, "ai_query_submitted", **columns)

    loads = [
        [],
        [
            make_query("a", event_id=None),
            make_query(None, event_id="x"),
            make_query("a", session_id=None),
        ],
        [
            make_query("b", event_id=None),
            make_query("b", event_id="x"),
            make_event("a", None, event_id=""),
        ],
    ]
    users = [user("a"), user("b")]
    store = IncrementalTables(spark, str(tmp_path / "merged"))
    for load in loads:
        store.merge(make_users_df(spark, users), make_events_df(spark, load))
    raw_dir = write_raw_tables(
        tmp_path / "raw", app_users=users, app_events=loads[1] + loads[2]
    )
    assert_matches_sql(store.clean_events(), raw_dir, processed.CLEAN_EVENTS_SQL)
    assert_matches_sql(
        store.user_daily_activity(), raw_dir, processed.USER_DAILY_ACTIVITY_SQL
    )
    assert_matches_sql(store.user_features(), raw_dir, processed.USER_FEATURES_SQL)


def test_merge_recovers_from_failure_and_handles_late_arriving_users(
    spark, tmp_path, monkeypatch
):
    def make_query(user_id, **columns):
        return make_event(user_id, "ai_query_submitted", **columns)

    def fail_on_features_write(table, df, batch):
        if table.keys == ["user_id"]:
            raise ConnectionError
        original_write(table, df, batch)

    def merge(user_ids, events):
        users_df = make_users_df(spark, map(user, user_ids))
        IncrementalTables(spark, str(tmp_path)).merge(
            users_df, make_events_df(spark, events)
        )

    merge("a", [make_query("a"), make_query("b"), make_query(None, event_id="damaged")])
    original_write = UpsertTable.write
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(UpsertTable, "write", fail_on_features_write)
        merge("a", [make_query("a", event_id="twice")])
    with pytest.raises(tables.MissingInputError, match="running or has failed"):
        funnels.funnel(spark, str(tmp_path))
    merge(
        "bc", [make_query("a", event_id="twice"), make_query("a", event_id="damaged")]
    )

    store = IncrementalTables(spark, str(tmp_path))
    assert collect_column(store.user_features(), "ai_query_count", "user_id") == [
        2,
        1,
        0,
    ]
    daily_rows = store.user_daily_activity().drop("activity_date").collect()
    assert sorted(daily_rows) == [("a", 2, 1, 2), ("b", 1, 1, 1)]


def test_revision_merge_preserves_signup_attributes_and_is_idempotent(spark, tmp_path):
    def make_revision(revision_id, user_id, exported_at, **columns):
        return user(
            user_id,
            "2025-02-02",
            revision_id=revision_id,
            exported_at=parse_timestamp(exported_at),
            **columns,
        )

    loads = [
        [
            make_revision(
                1, "old", "2025-05-02", plan="pro", experiment_group="treatment"
            ),
            make_revision(
                2, "new", "2025-05-01", plan="free", experiment_group="control"
            ),
            make_revision(3, "new", None),
        ],
        [
            make_revision(4, "old", "2025-05-01", plan="stale"),
            make_revision(5, "new", "2025-05-01", experiment_group="treatment"),
        ],
    ]
    users = CanonicalUsers(spark, str(tmp_path))
    users.start_from(make_users_df(spark, [user("old", plan="free")]))
    for load_index in (0, 1, 0):
        users.merge(make_df(spark, schemas.USER_REVISIONS, loads[load_index]))
    merged_df = users.read().select(
        "user_id", month("signup_date"), "experiment_group", "plan", "revision_id"
    )
    assert sorted(merged_df.collect()) == [
        ("new", 2, "control", None, 5),
        ("old", 1, None, "pro", 1),
    ]
    assert users.rejected().select("revision_id", "reason").collect() == [
        (3, "missing_exported_at")
    ]
