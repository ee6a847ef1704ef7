"""Exact deduplication by block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer ID
(the ``name`` column). Adjacent pairs of IDs then get new IDs, level by level, until each text has
one. IDs are assigned by comparing full values, so different texts can never collide.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    posexplode_outer,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from waymark.llm.buffers import release_memory_after
from waymark.llm.columns import WHITE_SPACE, document_key, text_or_empty
from waymark.llm.joins import filter_documents_by_key, lookup_join
from waymark.sources.scratch import materialize

BLOCK_BYTES = 1024


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after removing all whitespace.

    Each group keeps the text with the most code points, breaking ties by smallest ID. Returns one
    row per document: ``document`` (its key), ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the text without whitespace. The digest is not used for grouping.
    Null, empty and blank texts form one group. Duplicate rows of a document count once. Texts are
    compared in full, other columns are ignored, and empty input returns no rows.
    """
    content_ids = compute_content_ids(docs, block_bytes)
    longest_doc = F.min(struct((-col("n_chars")).alias("shortness"), "document"))
    duplicate_groups = materialize(
        content_ids.groupBy("level", "name")
        .agg(longest_doc["document"].alias("keeper"), F.count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    canonical_key = coalesce("keeper", "document")
    return lookup_join(
        content_ids, duplicate_groups, ["level", "name"], "document", "left"
    ).select(
        "document",
        "document.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == col("document")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep one row per distinct text, ignoring whitespace and preserving all columns."""
    return filter_documents_by_key(
        docs, find_exact_duplicates(docs, block_bytes).filter("kept")
    )


def compute_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each ``document`` with ``n_chars``, ``sha256`` and its content ID, ``(level, name)``.

    A text is complete once it is reduced to a single ID and skips later levels. The row count
    halves at each level, and the text itself is shuffled only once.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    blocks = _split_into_blocks(docs, block_bytes)
    content_ids = None
    for level in count():
        ranked = dense_rank_values(blocks)
        is_complete = col("text.n_blocks") <= 2**level
        completed = ranked.filter(is_complete).select(
            "text.*", lit(level).alias("level"), "name"
        )
        content_ids = (
            completed if content_ids is None else content_ids.unionByName(completed)
        )
        if ranked.filter(~is_complete).isEmpty():
            return materialize(content_ids.drop("n_blocks").distinct())
        blocks = _merge_adjacent_pairs(ranked.filter(~is_complete))


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    whitespace_bytes = WHITE_SPACE.encode()

    def split_batch(texts: pa.Array) -> pa.Array:
        digests, blocks = [], []
        for text in texts:
            data = text.as_py().translate(None, whitespace_bytes)
            digests.append(hashlib.sha256(data).digest())
            starts = range(0, len(data) or 1, block_bytes)
            blocks.append([data[start : start + block_bytes] for start in starts])
        columns = [
            pa.array(digests, pa.binary()),
            pa.array(blocks, pa.list_(pa.binary())),
        ]
        return pa.StructArray.from_arrays(columns, ["sha256", "blocks"])

    @arrow_udf("sha256 binary, blocks array<binary>")
    def split_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(map(split_batch, batches))

    split_docs = docs.select(
        document_key().alias("document"),
        length(text_or_empty()).alias("n_chars"),
        split_udf(text_or_empty().cast("binary")).alias("cut"),
    )
    metadata = struct(
        "document", "n_chars", "cut.sha256", size("cut.blocks").alias("n_blocks")
    )
    return split_docs.select(metadata.alias("text"), "cut.blocks").select(
        "text", posexplode_outer("blocks").alias("position", "value")
    )


def _merge_adjacent_pairs(ranked: DataFrame) -> DataFrame:
    # An unpaired trailing ID is serialized without a comma, so it cannot collide with a pair.
    left, right = (F.max(when(col("position") % 2 == i, col("name"))) for i in (0, 1))
    return ranked.groupBy("text", shiftright("position", 1).alias("position")).agg(
        concat_ws(",", left, right).cast("binary").alias("value")
    )


def _sort_prefix(value: Column) -> Column:
    """Return a compact leading sort key, so range partition bounds need not store full blocks."""
    return xxhash64(value)


def dense_rank_values(blocks: DataFrame) -> DataFrame:
    """Assign each ``(text, position, value)`` row the global dense rank of its value as ``name``.

    Range partitioning can split runs of equal values to avoid skew: a block that makes up a third
    of the corpus is spread over a third of the tasks. Each task ranks its own partition and emits
    its boundary values, which are used to compute the offsets between partitions.
    """
    sorted_blocks = (
        blocks.withColumn("prefix", _sort_prefix(col("value")))
        .repartitionByRange("prefix", xxhash64("text", "position"))
        .sortWithinPartitions("prefix", "value")
    )
    schema = blocks.select("text", "position").schema.toNullable()
    schema = schema.add("slice", "integer").add("rank", "long").add("edge", "binary")
    ranked = materialize(
        sorted_blocks.mapInArrow(
            lambda batches: release_memory_after(_rank_partition(batches)), schema
        )
    )
    boundary_rows = (
        ranked.filter(col("edge").isNotNull()).select("slice", "rank", "edge").collect()
    )
    offsets = blocks.sparkSession.createDataFrame(
        _compute_partition_offsets(boundary_rows)
    )
    global_rank = coalesce(
        try_element_at("edge_names", "rank"), col("offset") + col("rank")
    )
    return (
        ranked.filter(col("edge").isNull())
        .join(broadcast(offsets), "slice")
        .select("text", "position", global_rank.alias("name"))
    )


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield dense ranks within a sorted partition, followed by one row per boundary value.

    Boundary values have the partition's first or last prefix and may also occur in other
    partitions. There are at most two, unless prefixes collide.
    """

    def build_batch(
        text: pa.Array, position: pa.Array, ranks: Sequence[int], boundary: pa.Array
    ):
        partition_ids = np.full(len(ranks), TaskContext.get().partitionId(), np.int32)
        columns = [text, position, partition_ids, pa.array(ranks, pa.int64()), boundary]
        return pa.record_batch(columns, ["text", "position", "slice", "rank", "edge"])

    last_rank, last_value, boundaries = -1, None, {}
    for batch in batches:
        values, prefixes = batch["value"], batch["prefix"].to_numpy()
        value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new = np.append(values[0].as_py() != last_value, value_changed)
        ranks = last_rank + np.cumsum(is_new)
        last_rank = ranks[-1]
        last_value = values[-1].as_py()
        yield build_batch(
            batch["text"], batch["position"], ranks, pa.nulls(len(ranks), pa.binary())
        )

        boundaries = {
            prefix: boundaries.get(prefix, {})
            for prefix in (next(iter(boundaries), prefixes[0]), prefixes[-1])
        }
        for i in np.flatnonzero(is_new & np.isin(prefixes, list(boundaries))):
            boundaries[prefixes[i]][ranks[i]] = values[i].as_py()
    for values_by_rank in boundaries.values():
        placeholder = batch.take([0] * len(values_by_rank))
        yield build_batch(
            placeholder["text"],
            placeholder["position"],
            list(values_by_rank),
            pa.array(values_by_rank.values()),
        )


def _compute_partition_offsets(boundary_rows: Sequence[Row]) -> pa.Table:
    """Compute each partition's global boundary ranks and the offset for its interior ranks."""
    global_ranks, n_distinct, partitions = {}, 0, []
    for partition_id, partition_rows in groupby(
        sorted(boundary_rows), key=lambda row: row.slice
    ):
        offset, boundary_ranks, next_rank = 0, {}, 0
        for _, rank, value in partition_rows:
            if rank > next_rank:
                offset = n_distinct - next_rank
                n_distinct += rank - next_rank
            boundary_ranks[rank] = global_ranks.setdefault(bytes(value), n_distinct)
            n_distinct += boundary_ranks[rank] == n_distinct
            next_rank = rank + 1
        partitions.append(
            {"slice": partition_id, "offset": offset, "edge_names": boundary_ranks}
        )
    field_types = {
        "slice": pa.int32(),
        "offset": pa.int64(),
        "edge_names": pa.map_("int64", "int64"),
    }
    return pa.Table.from_pylist(partitions, pa.schema(field_types))
