"""Tests for shard balance, contiguous slots and limited data movement when the shard tree changes."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.llm import corpora
from waymark.llm import queries, sharding
from waymark.llm.sharding import Shard, ShardTree, assign_shards, write_shards

N_KEYS = 24_000
TREE = ShardTree.regular(24)


def collect_shard_assignments(spark, *trees: ShardTree) -> list[tuple]:
    columns = [
        tree.shard_of(col("id")).alias(f"in_{i}") for i, tree in enumerate(trees)
    ]
    return spark.range(N_KEYS).select(*columns).collect()


def collect_reassignments(
    spark, before: ShardTree, after: ShardTree
) -> list[tuple[int, int]]:
    return [
        (old, new)
        for old, new in collect_shard_assignments(spark, before, after)
        if old != new
    ]


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_specs = [
        ("a", "1", 1),
        ("a", "1", 3),
        ("a", "2", 2),
        ("b", "1", 4),
        ("b", "2", 0),
    ]
    tree = ShardTree([Shard(number, *spec) for number, spec in enumerate(shard_specs)])
    counts = Counter(shard for (shard,) in collect_shard_assignments(spark, tree))
    assert 4 not in counts
    assert [counts[i] / N_KEYS for i in range(4)] == pytest.approx(
        [0.1, 0.3, 0.2, 0.4], abs=0.012
    )


def test_adding_shard_in_new_region_reassigns_only_its_share(spark):
    reassignments = collect_reassignments(spark, TREE, ShardTree.regular(25))
    assert {new for _, new in reassignments} == {24}
    assert len(reassignments) == pytest.approx(N_KEYS / 25, rel=0.12)


def test_documents_move_only_into_subtrees_that_gained_weight(spark):
    reweighted_tree = ShardTree([replace(TREE.shards[0], weight=3.0), *TREE.shards[1:]])
    paths = {
        shard.number: (shard.region, shard.rack, shard.number) for shard in TREE.shards
    }
    reassignments = collect_reassignments(spark, TREE, reweighted_tree)
    assert reassignments
    for old, new in reassignments:
        divergence_depth = next(
            depth for depth in (1, 2, 3) if paths[old][:depth] != paths[new][:depth]
        )
        assert paths[new][:divergence_depth] == paths[0][:divergence_depth]


def test_pinned_weights_limit_rebalancing_to_rack_of_new_shard(spark):
    pinned_weights = {("region-0",): 12.0, ("region-0", "rack-0"): 4.0}
    reassignments = collect_reassignments(
        spark,
        TREE,
        ShardTree([*TREE.shards, Shard(24, "region-0", "rack-0")], pinned_weights),
    )
    assert set(reassignments) == {(old, 24) for old in range(4)}


def test_sample_corpus_shard_layout(spark, sample_dir):
    texts = corpora.read_column_mapping(sample_dir, "documents", "doc_id", "text")
    rows = corpora.collect_by_id(queries.shard_layout(spark, sample_dir))
    assert {i: (row["size"], row.text_crc32) for i, row in rows.items()} == {
        i: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for i, text in texts.items()
    }
    assert {row.shard for row in rows.values()} == set(range(24))
    assert all(row.grown_shard in (row.shard, 24) for row in rows.values())
    assert_contiguous_slots(rows.values())


def test_layout_checksums_are_computed_after_sharding(spark, sample_dir, monkeypatch):
    def assign_shards_with_corruption(docs, tree):
        # Simulate data corruption in transit.
        return assign_shards(docs, tree).withColumn("text", concat("text", lit("!")))

    monkeypatch.setattr(sharding, "assign_shards", assign_shards_with_corruption)
    texts = corpora.read_column_mapping(sample_dir, "documents", "doc_id", "text")
    corrupted = {i: f"{text}!".encode() for i, text in texts.items()}
    rows = corpora.collect_by_id(queries.shard_layout(spark, sample_dir))
    assert {i: (row["size"], row.text_crc32) for i, row in rows.items()} == {
        i: (len(text) + 8, zlib.crc32(text)) for i, text in corrupted.items()
    }


def test_edge_case_documents_round_trip_regardless_of_partitioning(spark, tmp_path):
    docs = corpora.make_edge_case_documents_df(spark).withColumn("slot", lit("old"))
    tree = ShardTree.regular(2)
    assigned_df = assign_shards(docs, tree)
    write_shards(docs.repartition(5), tree, str(tmp_path / "shards"))
    stored_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(stored_rows) == len(corpora.EDGE_CASE_DOCUMENTS)
    assert_contiguous_slots(stored_rows)
    assert {(row.shard, row.slot): row.asDict() for row in stored_rows} == {
        (row.shard, row.slot): row.asDict() for row in assigned_df.collect()
    }


@pytest.mark.parametrize(
    "shards",
    [[], [Shard(0, "a", "b", 0)], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b")] * 2],
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
