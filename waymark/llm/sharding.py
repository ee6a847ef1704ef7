"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level of the tree, every child gets an exponentially distributed score from the hash of the
document id and the child's path, with a rate equal to its weight. The lowest score is selected, so
children are chosen in proportion to their weights. A score changes only when that child's weight
does, so no document moves between siblings whose weights are both unchanged. Only built-in
functions are used.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    floor,
    from_json,
    lit,
    log,
    row_number,
    struct,
    transform,
    xxhash64,
)

from waymark.functions.columns import hash_uniform
from waymark.llm.columns import let
from waymark.session import get_shuffle_partitions

_LEAVES = "array<struct<path:string,weight:double,below:int>>"
_RACKS = f"array<struct<path:string,weight:double,below:{_LEAVES}>>"
_REGIONS = f"array<struct<path:string,weight:double,below:{_RACKS}>>"


@dataclass(frozen=True)
class Shard:
    """A shard's number, location and relative capacity. A weight of zero drains the shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy in which a node's weight is the sum of its shards' weights.

    ``pinned`` overrides the weight of a ``(region,)`` or ``(region, rack)`` with a fixed value, so
    changes below that node do not move documents into or out of it.
    """

    shards: Sequence[Shard]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) != len(self.shards):
            raise ValueError("shard numbers must differ")
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )
        if not all(0 < weight < math.inf for weight in self.pinned.values()):
            raise ValueError("pinned weights must be finite and positive")

    @classmethod
    def regular(
        cls, n_shards: int, racks_per_region: int = 3, shards_per_rack: int = 4
    ):
        """Build a tree of equally weighted shards, filling racks and regions in order.

        Adding a shard in a new region moves documents only to that shard. The same holds for any
        new shard whose rack and region are pinned; otherwise their weights increase and documents
        also move to their existing shards.
        """
        rack_ids = [shard_id // shards_per_rack for shard_id in range(n_shards)]
        return cls(
            [
                Shard(
                    shard_id, f"region-{rack_id // racks_per_region}", f"rack-{rack_id}"
                )
                for shard_id, rack_id in enumerate(rack_ids)
            ]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key, scoring the children along one root-to-leaf path."""
        active_shards = [shard for shard in self.shards if shard.weight]
        node = from_json(
            lit(json.dumps(self._children(active_shards, depth=1))), _REGIONS
        )
        for _ in ("region", "rack", "shard"):
            node = let(
                node,
                lambda children: _select_by_rendezvous_hash(children, key)["below"],
            )
        return node

    def _children(self, shards: Sequence[Shard], depth: int) -> list[dict]:
        shards_by_path = defaultdict(list)
        for shard in shards:
            shards_by_path[(shard.region, shard.rack, shard.number)[:depth]].append(
                shard
            )
        return [
            {
                "path": json.dumps(path),
                "weight": float(
                    self.pinned.get(path) or math.fsum(s.weight for s in members)
                ),
                "below": path[-1] if depth == 3 else self._children(members, depth + 1),
            }
            for path, members in sorted(shards_by_path.items())
        ]


def _select_by_rendezvous_hash(children: Column, key: Column) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        score = -log(hash_uniform(child["path"], key)) / child["weight"]
        return struct(score.alias("wait"), index.alias("index"))

    return children[array_min(transform(children, score_child))["index"]]


def assign_shards(docs: DataFrame, tree: ShardTree, seed: int = 0) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns on rows with a ``doc_id``.

    The shard depends only on the id and the tree, so large sources and large duplicate groups do
    not cause skew. Slots number a shard's rows consecutively from 0, shuffled by ``seed``. Rows
    with the same id, including null, share a shard and get consecutive slots, ordered by content
    hash. All other columns pass through unchanged, and empty input returns no rows.

    To avoid sorting a whole shard in one task, the shuffled order is split into bands whose sizes
    are computed from the ids alone. The band table has a few rows per task or one per shard, and
    is broadcast.
    """
    n_bands = math.ceil(
        8 * get_shuffle_partitions(docs.sparkSession) / len(tree.shards)
    )
    doc_id = col("row.doc_id")
    sort_key = hash_uniform(lit("slot"), lit(seed), doc_id)
    sharded_docs = docs.drop("shard", "slot").select(struct("*").alias("row"))
    sharded_docs = sharded_docs.withColumns(
        {"shard": tree.shard_of(doc_id), "band": floor(sort_key * n_bands)}
    )

    content_hash = xxhash64(col("row").cast("string"))
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("band"))
    bands = sharded_docs.groupBy("shard", "band").count()
    bands = bands.select(
        "shard", "band", (cumulative_count - col("count")).alias("first_slot")
    )
    band_window = Window.partitionBy("shard", "band").orderBy(
        sort_key, doc_id, content_hash
    )
    return (
        sharded_docs.withColumn("rank", row_number().over(band_window))
        .join(broadcast(bands), ["shard", "band"], "left")
        .select("row.*", "shard", (col("first_slot") + col("rank") - 1).alias("slot"))
    )


def write_shards(docs: DataFrame, tree: ShardTree, folder: str, seed: int = 0) -> None:
    """Write the rows as Parquet partitioned under ``folder/shard=N``, each file sorted by slot.

    The folder must not already exist.
    """
    sharded_docs = assign_shards(docs, tree, seed).sortWithinPartitions("shard", "slot")
    sharded_docs.write.partitionBy("shard").parquet(folder)
