"""Shared streaming utilities: file sources, stateful deduplication and micro-batch handling."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from waymark.sources import files
from waymark.sources.batch_tables import AppendTable, KeyedTable

# Applied unless overridden in the session config.
DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.pollingDelay": "100ms",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_query_start_lock = Lock()


def read_file_stream(
    spark: SparkSession, folder: str, schema: str, data_format: str = "parquet"
) -> DataFrame:
    """Stream files recursively from a folder, reading each file once."""
    files.make_folder(spark, folder)
    reader = spark.readStream.format(data_format).schema(schema)
    return (
        reader.option("recursiveFileLookup", True)
        .option("maxFileAge", "3650d")
        .load(folder)
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the first batch that contains it, aggregating its rows in that batch.

    ``dropDuplicates`` would send all rows of a hot key to one task and keep an arbitrary one. An
    aggregation combines them map-side and controls which values are kept. In a streaming query,
    ``current_timestamp`` is the batch timestamp and is preserved when the batch is replayed.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"), *aggregates)
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _query_start_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session config while a query starts and takes its own copy."""
    with _query_start_lock:
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in DEFAULT_SETTINGS.items()
        }
        n_partitions = state_partitions or spark.conf.get(
            _SHUFFLE_PARTITIONS_SETTING, None
        )
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            n_partitions or spark.sparkContext.defaultParallelism
        )
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one folder.

    Restarting on the same folder resumes from the checkpoint without data loss or double counting.
    """

    table: AppendTable | KeyedTable
    # Whether the job reads the clean events table rather than raw input.
    follows_clean_table = True
    # Whether the batch is cached before store(). If not, store() must evaluate it exactly once.
    caches_batch = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self) -> None:
        """Write the table's initial rows, if any, before the first batch."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output. Must be idempotent."""

    def read(self) -> DataFrame:
        """Read the job's table as of the last completed batch."""
        return self.table.read()

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval``, or with ``availableNow`` if none is given.

        The number of state partitions cannot change after the first run. It defaults to the
        session's ``spark.sql.shuffle.partitions`` or, if that is unset, its default parallelism.
        """
        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        with _query_start_settings(stream.sparkSession, state_partitions):
            return writer.start()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.caches_batch:
            self.store(batch_df, batch_id)
            return
        # Materialize the batch so state is updated exactly once, however often store() reads it.
        batch_df.persist()
        try:
            batch_df.count()
            self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()
