"""An append-only key set for deduplicating new rows without shuffling the stored keys."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from waymark.session import get_shuffle_partitions
from waymark.sources import files
from waymark.sources.key_filter import (
    probably_among,
    find_duplicate_hashes,
    split_duplicate_candidates,
)


def _encode_key(key: str) -> Column:
    """Encode the key as a non-null string, because a null-safe join cannot use bucketing."""
    return coalesce(concat(lit("="), key), lit(""))


class KeyLedger:
    """A bucketed table of seen keys. Duplicates are harmless, so a failed add is safe to retry."""

    def __init__(
        self, spark: SparkSession, table: str, n_buckets: int, is_new: bool = False
    ):
        self.spark = spark
        self.table = table
        self.n_buckets = n_buckets
        self._is_new = is_new

    def add(self, df: DataFrame, key: str) -> None:
        """Append the keys in ``df`` to the ledger. Null is treated as a regular key."""
        self._is_new = False
        entries = df.select(_encode_key(key).alias("entry"))
        entries.repartition(self.n_buckets, "entry").write.insertInto(self.table)

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Anti-join ``df`` (one row per key) against the ledger. Only ``df`` is shuffled.

        The ledger is pruned with a Bloom filter of the input keys, so only likely matches are
        sorted. Do not add a join hint: while the ledger is small, Spark pushes the join below the
        caller's aggregation to broadcast it, and a shuffle there would be skewed by hot keys.
        """
        seen_keys = self._likely_matches(df, key)
        return df.join(seen_keys, _encode_key(key) == col("entry"), "left_anti")

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split into definitely new, unique rows and possible duplicates, shuffling no rows."""
        encoded_df = df.withColumn("entry", _encode_key(key))
        entries = encoded_df.select("entry").union(self._likely_matches(df, key))
        duplicate_hashes = find_duplicate_hashes(entries, "entry")
        unique_rows, candidates = split_duplicate_candidates(
            encoded_df, "entry", duplicate_hashes, keep_filter=True
        )
        return unique_rows.drop("entry"), candidates.drop("entry")

    def _likely_matches(self, df: DataFrame, key: str) -> DataFrame:
        lookup_keys = df.select(_encode_key(key).alias("entry"))
        if self._is_new:
            # Nothing can match, and building the Bloom filter would cost an extra input scan.
            return lookup_keys.limit(0)
        return probably_among(self.spark.table(self.table), lookup_keys, ["entry"])


@contextmanager
def open_ledger(spark: SparkSession, folder: str) -> Iterator[KeyLedger]:
    """Open or create the ledger in ``folder``. A new ledger gets one bucket per shuffle partition.

    Spark reads bucketing metadata only from its catalog, so the files are registered as an
    external table until the ``with`` block exits.
    """
    existing = files.children(spark, folder)
    [layout] = existing or [f"{get_shuffle_partitions(spark)}-buckets"]
    n_buckets = int(layout.removesuffix("-buckets"))
    table = f"waymark_ledger_{uuid.uuid4().hex}"
    files.make_folder(spark, f"{folder}/{layout}")
    spark.sql(
        f"CREATE TABLE {table} (entry STRING) USING parquet "
        f"OPTIONS (compression '{files.COMPACT_CODEC}') "
        f"CLUSTERED BY (entry) INTO {n_buckets} BUCKETS LOCATION {{location}}",
        location=files.qualify_path(spark, f"{folder}/{layout}"),
    )
    try:
        yield KeyLedger(spark, table, n_buckets, is_new=not existing)
    finally:
        spark.sql(f"DROP TABLE {table}")
