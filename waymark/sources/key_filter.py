"""Bloom filters that prune a large table before a shuffle that needs only some of its keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from waymark.sources.scratch import materialize

# 2^21 64-bit words give a 1% false positive rate at ten million keys.
BLOOM_FILTER_WORDS = 1 << 21


def probably_among(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    n_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return all rows whose key is in ``wanted``, plus false positives, without shuffling them.

    Only the Bloom filter's non-zero words are broadcast, so the broadcast never exceeds ``n_words``
    rows. More keys only raise the false positive rate. Rows with the same key are kept or dropped
    together, and null is treated as a regular key.
    """
    bloom_filter, might_contain = _build_bloom_filter(wanted, keys, n_words)
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def find_duplicate_hashes(rows: DataFrame, key: str) -> DataFrame:
    """Return the key hashes that occur more than once. Only the hashes are shuffled."""
    return rows.groupBy(_key_hash(key)).count().filter(col("count") > 1).drop("count")


def split_duplicate_candidates(
    rows: DataFrame,
    key: str,
    duplicate_hashes: DataFrame,
    n_words: int = BLOOM_FILTER_WORDS,
    keep_filter: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those definitely not in ``duplicate_hashes`` and duplicate candidates.

    The rows are not shuffled. Candidates include every row of a duplicated key, plus unique rows
    with a hash collision or a Bloom filter false positive, so the caller must compare the keys.
    ``keep_filter`` eagerly materializes the filter once, for outputs read by separate jobs.
    """
    bloom_filter, might_contain = _build_bloom_filter(
        duplicate_hashes, ["key_hash"], n_words
    )
    if keep_filter:
        bloom_filter = materialize(bloom_filter)
    unique_rows, candidates = (
        rows.select("*", _key_hash(key))
        .join(broadcast(bloom_filter), might_contain, how)
        .drop("key_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique_rows, candidates


def _key_hash(key: str) -> Column:
    return xxhash64(key).alias("key_hash")


def _build_bloom_filter(
    wanted: DataFrame, keys: Sequence[str], n_words: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's words and the join condition that tests membership."""
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(n_words))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), _extract_bit_index(key_hash, offset)
        )
        for offset in (46, 52, 58)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    words = wanted.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return words, might_contain


def _extract_bit_index(key_hash: Column, offset: int) -> Column:
    return shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
