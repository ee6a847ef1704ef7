"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from waymark.llm.joins import lookup_join
from waymark.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component's ``leader``, given integer edges ``(a, b)``.

    In each iteration, every node picks the node with the lowest hash within two hops as its leader,
    and nodes with the same leader are merged. This removes a constant fraction of the nodes, even
    on long chains, and repeats until no edges remain. To avoid skew, high-degree nodes are only
    processed by aggregations and salted joins.
    """
    leader_mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        leader_mappings.append(_elect_leaders(edges, seed=len(leader_mappings)))
        for endpoint, other in ("ab", "ba"):
            leaders = leader_mappings[-1].withColumnRenamed("node", endpoint)
            edges = lookup_join(edges, leaders, [endpoint], other).select(
                col("leader").alias(endpoint), other
            )
        edges = _normalize_edges(edges)

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    )
    for mapping in reversed(leader_mappings):
        joined = lookup_join(
            mapping, components.toDF("leader", "last"), ["leader"], "node", "left"
        )
        components = materialize(
            joined.select("node", coalesce("last", "leader").alias("leader"))
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def select_by_lowest_hash(candidates: DataFrame) -> DataFrame:
        leader = min_by("leader", xxhash64(lit(seed), "leader"))
        return materialize(candidates.groupBy("node").agg(leader.alias("leader")))

    # Emit each edge in both directions, plus a self-loop for each endpoint.
    pairs = [
        struct(col(x).alias("node"), col(y).alias("via")) for x in "ab" for y in "ab"
    ]
    neighbours = edges.select(inline(array(*pairs)))
    one_hop_leaders = select_by_lowest_hash(
        neighbours.withColumnRenamed("via", "leader")
    )
    return select_by_lowest_hash(
        lookup_join(neighbours, one_hop_leaders.toDF("via", "leader"), ["via"], "node")
    )
