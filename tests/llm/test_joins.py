"""Tests for salted lookup joins and connected components."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import make_df
from tests.llm.corpora import reference_connected_components
from waymark.llm.components import connected_components
from waymark.llm.joins import lookup_join


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def test_lookup_join_spreads_hot_key_across_partitions(wide, nothing_is_small):
    skewed_df = wide.range(8000).withColumn("key", col("id") % 2 * col("id"))
    lookup_df = wide.range(4000).select(
        col("id").alias("key"), (2 * col("id")).alias("double")
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], "id", "left").withColumn(
        "task", spark_partition_id()
    )
    rows = joined_df.collect()
    assert len(rows) == 8000
    assert all(row.double == (2 * row.key if row.key < 4000 else None) for row in rows)
    assert len({row.task for row in rows if row.key == 0}) >= 6


def test_components_match_reference_for_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain_edges = list(pairwise(rng.sample(range(-300, 0), 300)))
    star_edges = [(2**63 - 1, leaf) for leaf in range(1000, 3000)]
    random_edges = [tuple(rng.sample(range(500), 2)) for _ in range(250)]
    edges = chain_edges + star_edges + random_edges + random_edges[:20]
    component_ids = dict(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        reference_connected_components(component_ids, component_ids.items()) == expected
    )
    assert len(set(component_ids.values())) == len(set(expected.values()))


def test_graph_with_only_self_loops_returns_no_components(spark):
    assert (
        connected_components(make_df(spark, "a bigint, b bigint", [(1, 1)])).collect()
        == []
    )
