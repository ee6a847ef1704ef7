"""Near-duplicate document detection using SimHash and covering LSH (Pagh, 2016).

Standard locality-sensitive hashing has false negatives. A covering family of bit masks has none:
for any pair within the Hamming radius, at least one mask excludes all of the differing bits.
"""

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    map_from_arrays,
    size,
)

from waymark.llm.buffers import release_memory_after
from waymark.llm.columns import document_key, text_or_empty
from waymark.llm.components import connected_components
from waymark.llm.joins import filter_documents_by_key, lookup_join
from waymark.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
# Buckets with more fingerprints than this are split by additional masks before pairwise comparison.
BUCKET_SIZE = 256

# Long texts are split and hashed in chunks to bound memory use beyond the text itself.
_TEXT_CHUNK_RE = re.compile(rb".{1,1000000}\S*", re.DOTALL)
_HASH_BATCH_SIZE = 100_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster documents transitively, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row with ``document`` (its key), ``doc_id``, ``fingerprint``,
    ``component_id`` (the smallest id in the cluster) and ``kept`` (whether it is that document).
    Null texts and texts without words get fingerprint zero and are clustered like any other.
    Duplicate rows get identical results. Texts are not truncated, other columns are ignored, and
    empty input returns no rows. ``bucket_size`` only affects performance, never the clusters.
    """
    if shingle_words < 1 or radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "need shingle_words >= 1, radius >= 0 and bucket_size >= 2 ** radius"
        )
    doc_fingerprints = materialize(
        docs.select(
            document_key().alias("document"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate by fingerprint so that exact duplicates enter the search only once.
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), count("*").alias("n_rows")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, radius, bucket_size)
    )
    clusters = materialize(
        fingerprints.join(
            components.toDF("fingerprint", "leader"), "fingerprint", "left"
        )
        .filter(col("leader").isNotNull() | (col("n_rows") > 1))
        .select(
            "fingerprint", "first", coalesce("leader", "fingerprint").alias("leader")
        )
    )
    min_keys = materialize(
        clusters.groupBy("leader").agg(F.min("first").alias("first"))
    )
    canonical_docs = materialize(
        lookup_join(clusters.drop("first"), min_keys, ["leader"], "fingerprint")
    )
    canonical_key = coalesce("first", "document")
    return lookup_join(
        doc_fingerprints, canonical_docs, ["fingerprint"], "document", "left"
    ).select(
        "document",
        "document.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("document")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    return filter_documents_by_key(
        docs, find_near_duplicates(docs, shingle_words, radius).filter("kept")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash from the XXH64 hashes of a text's word shingles.

    A bit is set if it is set in more than half of the hashes. ASCII letters are lowercased first.
    A text shorter than one shingle is treated as a single shingle.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(map(hash_batch, batches))

    return simhash(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_RE.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    word_iters = tee(chain(first_words, words), len(first_words))
    shingles = map(
        b" ".join, zip(*[islice(it, i, None) for i, it in enumerate(word_iters)])
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))

    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while (batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint32)
        )
        n_shingles += batch.size
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0]


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks such that any ``radius`` bits outside ``base_mask`` are excluded by some mask.

    Each free bit is labelled with a non-zero vector of ``radius + 1`` bits, and mask ``v`` contains
    the bits whose label has an odd dot product with ``v``. Any ``radius`` labels are orthogonal to
    some non-zero ``v``. Unit vectors are assigned first so that every mask gains at least one bit.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    # Spark longs are signed, so the most significant bit has the value -(2 ** 63).
    free_bits = [
        bit
        for bit in (*(1 << i for i in range(FINGERPRINT_BITS - 1)), -(1 << 63))
        if not bit & base_mask
    ]
    labels = [vectors[i % len(vectors)] for i in range(len(free_bits))]
    return [
        base_mask
        + sum(
            bit for bit, label in zip(free_bits, labels) if (label & v).bit_count() % 2
        )
        for v in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct near-duplicate fingerprints.

    The edges give the same connected components as the full set of pairs within ``radius``.

    Members of an oversized bucket differ only outside its mask, so a covering family over those
    bits splits it without losing a pair. Each split fixes more than half of the free bits, so even
    the densest cluster fits within ``bucket_size`` after three splits.
    """
    bucket_keys = ["mask", "masked"]
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks_to_split, candidates = [0], None
    while masks_to_split:
        child_masks = map_from_arrays(
            lit(masks_to_split).cast("array<long>"),
            lit([build_covering_masks(radius, mask) for mask in masks_to_split]),
        )
        entries = pending.select(
            "fingerprint",
            explode(child_masks[col("mask")].cast("array<long>")).alias("mask"),
        ).withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))
        sizes = entries.groupBy(*bucket_keys).count()
        oversized = materialize(
            sizes.filter(col("count") > bucket_size).select(*bucket_keys)
        )
        within_limit = lookup_join(
            entries, oversized, bucket_keys, "fingerprint", "left_anti"
        )
        candidates = (
            within_limit if candidates is None else candidates.unionByName(within_limit)
        )
        # Safe to collect: the possible masks depend only on the radius, not on the data size.
        masks_to_split = oversized.agg(collect_set("mask")).first()[0]
        if masks_to_split:
            pending = lookup_join(
                entries, oversized, bucket_keys, "fingerprint", "left_semi"
            ).distinct()

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_spanning_edges(batch["members"], radius)

    return (
        candidates.groupBy(*bucket_keys)
        .agg(collect_set("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("members")
        .mapInArrow(generate_edges, "a long, b long")
    )


def _find_spanning_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Run union-find on same-bucket pairs within ``radius`` and return node-to-root edges."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_ids = np.unique(members, return_inverse=True)
    root = np.arange(nodes.size)

    indices = np.arange(members.size)
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < bucket_end[indices]]
        distance = np.bitwise_count(
            (members[indices] ^ members[indices + offset]).view(np.uint64)
        )
        matches = indices[distance <= radius]
        a = node_ids[matches]
        b = node_ids[matches + offset]
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
    is_child = nodes != nodes[root]
    return pa.record_batch({"a": nodes[is_child], "b": nodes[root][is_child]})
