"""Tests for tables updated incrementally by numbered batches, and their storage helpers."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from tests.builders import collect_column, make_df
from waymark.sources import files, scratch
from waymark.sources.batch_tables import (
    REMOVED,
    AppendTable,
    CounterTable,
    DatedTable,
    UpsertTable,
)
from waymark.sources.key_ledger import open_ledger
from waymark.sources.loads import split_into_loads

SCHEMA = "key string, value bigint"


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for batch_id, value in ((0, 1), (0, 2), (1, 3)):
        table.write(make_df(spark, SCHEMA, [("a", value)]), batch_id)
    assert collect_column(table.read(), "value") == [1, 3]


@pytest.mark.parametrize("snapshot_every", [1, 2, 32])
def test_upserts_replace_and_remove_rows(spark, tmp_path, snapshot_every):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every)
    batches = [
        [("a", 1, None), ("b", 1, None), ("c", 1, None)],
        [("a", None, False), ("b", 1, True), ("c", 1, True)],
        [("c", 3, False)],
    ]
    for batch_id in (0, 1, 2, 1):
        table.write(
            make_df(spark, f"{SCHEMA}, {REMOVED} boolean", batches[batch_id]), batch_id
        )
    assert sorted(table.read().collect()) == [("a", None), ("c", 3)]


@pytest.mark.parametrize("snapshot_every", [1, 2, 32])
def test_counter_updates_are_idempotent_per_batch(spark, tmp_path, snapshot_every):
    table = CounterTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every)
    for batch_id in (0, 1, 1, 2, 2):
        table.write(make_df(spark, SCHEMA, [("a", 10**batch_id)]), batch_id)
    assert table.read().collect() == [("a", 111)]


def test_count_numbered_paths(spark, tmp_path):
    for number in range(18):
        assert files.count_numbered_paths(spark, f"{tmp_path}/n") == number
        (tmp_path / f"n{number}").mkdir()


def test_superseded_batches_are_never_listed(spark, tmp_path, monkeypatch):
    def record_listing(spark, folder):
        listings.append(original_children(spark, folder))
        return listings[-1]

    listings, original_children = [], files.children
    monkeypatch.setattr(files, "children", record_listing)
    table = CounterTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    for batch_id in range(13):
        table.write(make_df(spark, SCHEMA, [("a", 1)]), batch_id)
        assert table.last_batch() == batch_id
    assert table.read().collect() == [("a", 13)]
    assert max(map(len, listings)) == 2


def test_dated_table_resumes_interrupted_write_and_prunes_partitions(
    spark, tmp_path, monkeypatch
):
    def fail_move_on_last_day(spark, source, target):
        if str(days[-1]) in target:
            raise ConnectionError
        original_move(spark, source, target)

    days = [date(2025, 1, day) for day in (1, 2, 3)]
    original_move = files.move
    table = DatedTable(spark, str(tmp_path), SCHEMA)
    df = make_df(
        spark, f"{SCHEMA}, event_date date", [("a", day.day, day) for day in days]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "move", fail_move_on_last_day)
        table.write(df, 0)
    table.write(df, 0)
    table.write(df.filter("value = 1"), 1)
    assert collect_column(table.read(days), "value") == [1, 1, 2, 3]
    assert len(table.read([days[1], date(2030, 1, 1)]).inputFiles()) == 1
    assert table.read([]).isEmpty()


def test_interrupted_write_leaves_no_output(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(1).write.parquet(path)
        raise ConnectionError

    target = str(tmp_path / "result")
    with pytest.raises(ConnectionError):
        files.write_once(spark, target, write_then_fail)
    assert files.children(spark, str(tmp_path)) == []
    assert files.write_once(spark, target, spark.range(2).write.parquet)
    assert not files.write_once(spark, target, write_then_fail)
    assert spark.read.parquet(target).count() == 2


def test_ledger_persists_keys_and_is_not_shuffled(spark, tmp_path):
    with open_ledger(spark, str(tmp_path)) as ledger:
        ledger.add(make_df(spark, SCHEMA, [("a", 1), (None, 2)]), "key")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 13)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with open_ledger(session, str(tmp_path)) as ledger:
        df = make_df(session, SCHEMA, [("a", 1), (None, 2), ("", 3), ("A", 4)])
        unseen_df = ledger.unseen(df, "key")
        plan = unseen_df._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan and "hashpartitioning(entry" not in plan
        assert collect_column(unseen_df, "value") == [3, 4]


def test_new_ledger_immediately_flags_added_key_as_possible_duplicate(spark, tmp_path):
    df = make_df(spark, SCHEMA, [("a", 1), ("b", 2), (None, 3), (None, 4)])
    with open_ledger(spark, str(tmp_path)) as ledger:
        assert [collect_column(part, "value") for part in ledger.split(df, "key")] == [
            [1, 2],
            [3, 4],
        ]
        ledger.add(df.filter("value = 2"), "key")
        assert [collect_column(part, "value") for part in ledger.split(df, "key")] == [
            [1],
            [2, 3, 4],
        ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_ledger_lookup_shuffles_only_aggregated_rows(spark, tmp_path, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = make_df(session, SCHEMA, [("hot", number) for number in range(9)])
    with open_ledger(session, str(tmp_path)) as ledger:
        ledger.add(make_df(session, SCHEMA, [("known", 0)]), "key")
        unseen_df = ledger.unseen(df.groupBy("key").min("value"), "key")
        plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert shuffle_inputs and all("HashAggregate" in node for node in shuffle_inputs)


@pytest.mark.parametrize("values", [[], [5], [5, 5, 5, 9], list(range(-10, 20))])
def test_loads_contain_each_row_once_in_ascending_ranges(spark, values):
    loads = split_into_loads(
        make_df(spark, "value bigint", [(value,) for value in values]), "value", 3
    )
    assert [
        value for load in loads for value in collect_column(load, "value")
    ] == values


def test_scratch_folders_are_created_under_checkpoint_root(spark):
    first, second = (scratch.create_scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(scratch.get_checkpoint_root(spark))


def test_temporary_folder_cleanup_preserves_siblings(spark):
    sibling = scratch.create_scratch_folder(spark, "test")
    with scratch.temporary_folder(spark, "test") as folder:
        files.make_folder(spark, f"{folder}/inner")
    assert not files.exists(spark, folder)
    assert files.exists(spark, sibling)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
