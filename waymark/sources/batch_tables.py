"""Parquet tables updated in numbered batches, for streaming and incremental loads.

Each batch is a folder that is committed atomically and at most once, so retries after a failure
are idempotent. Write cost scales with the batch size, not the table size.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from waymark.functions.columns import is_true
from waymark.sources import files

# ID of the batch that holds a table's initial rows, before the first data batch (ID 0).
INITIAL_BATCH = -1
# Optional tombstone column in an upsert: when true, the row's key is deleted.
REMOVED = "removed"


def _list_batch_ids(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name.removeprefix("batch=")) for name in files.children(spark, folder)
    )


def _read_batches(
    spark: SparkSession, folder: str, schema: str, batch_ids: Sequence[int]
) -> DataFrame:
    reader = spark.read.schema(f"{schema}, batch bigint")
    if batch_ids:
        reader = reader.option("basePath", folder)
    return reader.parquet(*[f"{folder}/batch={batch_id}" for batch_id in batch_ids])


class AppendTable:
    """An append-only table whose batch IDs are consecutive, starting at 0."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def n_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        return files.count_numbered_paths(self.spark, f"{self.path}/batch=")

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Append the batch unless it already exists. Return whether it was written."""
        writer = df.write.option("compression", files.COMPACT_CODEC)
        return files.write_once(
            self.spark, f"{self.path}/batch={batch_id}", writer.parquet
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batch_ids is None and files.exists(self.spark, self.path):
            return self.spark.read.schema(self.schema).parquet(
                self.path, recursiveFileLookup=True
            )
        return _read_batches(self.spark, self.path, self.schema, batch_ids or []).drop(
            "batch"
        )


class DatedTable:
    """An append-only table partitioned by ``event_date`` and then by batch.

    Reads list only the requested date partitions, regardless of how much history is stored.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Stage the batch and move its partitions into place. A retry moves only those left."""
        staging = f"{self.path}/_unfiled/batch={batch_id}"
        writer = df.hint("rebalance", "event_date").write.partitionBy("event_date")
        files.write_once(self.spark, staging, writer.parquet)
        for day in files.children(self.spark, staging):
            files.move(
                self.spark, f"{staging}/{day}", f"{self.path}/{day}/batch={batch_id}"
            )

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions, without the ``event_date`` column."""
        folders = (f"{self.path}/event_date={day}" for day in days)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *[folder for folder in folders if files.exists(self.spark, folder)]
        )


class KeyedTable(ABC):
    """A merge-on-read table with one row per key: the latest snapshot plus later deltas.

    A snapshot and its deltas form a generation of at most ``snapshot_every`` batches. This bounds
    the cost of a read: older generations stay in place but are never listed.
    Sorting the files by a column enables data skipping for reads that filter on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.sort_by = sort_by

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or ``INITIAL_BATCH`` before any data batch."""
        return max(self._current()[1], default=INITIAL_BATCH)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Apply the batch unless already applied. ``df`` must have at most one row per key."""
        generation, batch_ids = self._current()
        if batch_ids and batch_ids[-1] >= batch_id:
            return
        is_snapshot = len(batch_ids) >= self.snapshot_every
        if is_snapshot:
            updates = df.withColumn("batch", lit(batch_id))
            versions = self._versions(generation, batch_ids)
            df = self._merge(versions.unionByName(updates, allowMissingColumns=True))
        save = (
            df.sortWithinPartitions(self.sort_by) if self.sort_by else df
        ).write.parquet
        if is_snapshot:
            next_folder = self._folder(generation + 1)
            files.write_once(
                self.spark, next_folder, lambda path: save(f"{path}/batch={batch_id}")
            )
        else:
            files.write_once(
                self.spark, f"{self._folder(generation)}/batch={batch_id}", save
            )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows. ``key_filter`` runs first, so only selected keys are merged."""
        versions = self._versions(*self._current())
        return self._merge(key_filter(versions) if key_filter else versions)

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation-{generation}"

    def _current(self) -> tuple[int, list[int]]:
        """Return the latest generation and its batch IDs."""
        generation = max(
            files.count_numbered_paths(self.spark, f"{self.path}/generation-") - 1, 0
        )
        return generation, _list_batch_ids(self.spark, self._folder(generation))

    def _versions(self, generation: int, batch_ids: list[int]) -> DataFrame:
        schema = f"{self.schema}, {REMOVED} boolean"
        return _read_batches(self.spark, self._folder(generation), schema, batch_ids)

    def _values(self, versions: DataFrame) -> list[str]:
        return [
            name
            for name in versions.columns
            if name not in (*self.keys, REMOVED, "batch")
        ]

    @abstractmethod
    def _merge(self, versions: DataFrame) -> DataFrame:
        """Merge the stored versions of each key into its current row."""


class UpsertTable(KeyedTable):
    """A keyed table in which a batch upserts or deletes whole rows."""

    def _merge(self, versions: DataFrame) -> DataFrame:
        latest = max_by(struct(*self._values(versions), REMOVED), "batch")
        return (
            versions.groupBy(*self.keys)
            .agg(latest.alias("latest"))
            .select(*self.keys, "latest.*")
            .filter(~is_true(col(REMOVED)))
            .drop(REMOVED)
        )


class CounterTable(KeyedTable):
    """A keyed table in which a batch increments every non-key column."""

    def _merge(self, versions: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).cast(versions.schema[name].dataType).alias(name)
            for name in self._values(versions)
        ]
        return versions.groupBy(*self.keys).agg(*sums)
