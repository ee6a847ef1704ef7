"""Streaming jobs on raw input: cleaning, data quality monitoring and CSV ingestion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    min_by,
    struct,
    when,
)

from waymark.functions.times import day_of
from waymark.operators import cleaning, quality
from waymark.operators.grouping import stack
from waymark.sources import csv_exports, schemas
from waymark.sources.batch_tables import AppendTable, CounterTable
from waymark.streaming.runtime import StreamJob, deduplicate_stream, read_file_stream

# Number of consecutive ingest_seq values partitioned together, so a small batch writes few files.
_RUN_LENGTH = 1000


class CleanEvents(StreamJob):
    """Deduplicate events by event ID and append each first delivery if it is valid.

    The state holds three numbers per event ID and no payload. Deduplication emits a marker row
    with the ``ingest_seq`` of each first delivery; full rows bypass the state store. A window
    matches rows to markers within the batch in one pass, whereas a join would scan it twice.
    """

    follows_clean_table = False
    caches_batch = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AppendTable(spark, f"{folder}/clean_events", schemas.EVENTS)

    def transform(self, stream: DataFrame) -> DataFrame:
        markers = deduplicate_stream(
            stream, ["event_id"], F.min("ingest_seq").alias("ingest_seq")
        )
        # Pack the payload into a struct so markers are not shuffled and sorted with a null per field.
        payload = struct(*stream.drop("ingest_seq").columns).alias("content")
        valid_events = stream.filter(cleaning.is_valid_event()).select(
            "ingest_seq", payload
        )
        return stack(valid_events, markers.select("ingest_seq").dropna())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        seq_bucket = floor(col("ingest_seq") / _RUN_LENGTH)
        seq_window = (
            Window.partitionBy(seq_bucket).orderBy("ingest_seq").rangeBetween(0, 0)
        )
        is_marker = col("content").isNull()
        deduplicated_events = (
            batch_df.repartition(seq_bucket)
            .withColumn("is_first", bool_or(is_marker).over(seq_window))
            .filter(col("is_first") & ~is_marker)
            .select("ingest_seq", "content.*")
        )
        if not self.table.write(deduplicated_events, batch_id):
            # The batch was written just before a failure. Force evaluation to update the state.
            batch_df.count()

    def follow(self) -> DataFrame:
        """Read the clean events table as a stream for downstream jobs."""
        return read_file_stream(self.spark, self.table.path, schemas.EVENTS)


class QualityMonitor(StreamJob):
    """Count raw events and data quality defects by arrival date."""

    follows_clean_table = False

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        self.users = users
        count_fields = ", ".join(
            f"{name} bigint" for name in ("total_events", *quality.DEFECTS)
        )
        schema = f"received_date date, {count_fields}"
        self.table = CounterTable(
            spark,
            f"{folder}/daily_quality",
            schema,
            ["received_date"],
            snapshot_every=1,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.withColumn("received_date", day_of("received_at"))
        first_arrival = min_by("received_date", "ingest_seq").alias("first_arrival")
        return stack(
            events.select("received_date", "user_id", "event_ts"),
            deduplicate_stream(events, ["event_id"], first_arrival).select(
                "first_arrival"
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_events = batch_df.dropna(subset=["received_date"])
        unique_counts = batch_df.groupBy(
            col("first_arrival").alias("received_date")
        ).count()
        counts = (
            quality.count_defects(self.users, raw_events, ["received_date"])
            .join(unique_counts, "received_date", "left")
            .withColumn(
                "duplicate_events", col("total_events") - coalesce("count", lit(0))
            )
        )
        self.table.write(counts.drop("count"), batch_id)


def read_csv_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV exports under a folder as a stream of ``file_name, line_text`` rows."""
    return read_file_stream(spark, folder, "line_text string", "text").select(
        csv_exports.source_file_name().alias("file_name"), "line_text"
    )


class CsvIngest(StreamJob):
    """Parse incoming CSV event exports into typed rows and quarantine malformed lines."""

    follows_clean_table = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = AppendTable(
            spark, f"{folder}/events", f"file_name string, {schemas.CSV_EVENTS}"
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, line_text string, reason string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_malformed = col("status") != csv_exports.OK
        parsed = csv_exports.parse_events(stream)
        return parsed.withColumn("line_text", when(is_malformed, col("line_text")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        status = col("status")
        valid_rows = batch_df.filter(status == csv_exports.OK)
        self.events.write(
            valid_rows.select("file_name", *csv_exports.EVENT_COLUMNS), batch_id
        )
        malformed_rows = batch_df.filter(status != csv_exports.OK)
        self.quarantine.write(
            malformed_rows.select("file_name", "line_text", status.alias("reason")),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return valid and quarantined line counts and the event time range for each file."""
        reason = col("reason")
        return (
            stack(self.events.read(), self.quarantine.read())
            .groupBy("file_name")
            .agg(
                count_if(reason.isNull()).alias("n_ok"),
                count_if(reason == csv_exports.BAD_FIELDS).alias("n_bad_fields"),
                count_if(reason == csv_exports.BAD_TIME).alias("n_bad_time"),
                F.min("event_ts").alias("min_event_ts"),
                F.max("event_ts").alias("max_event_ts"),
            )
        )
