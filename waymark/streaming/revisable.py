"""Streaming jobs on the clean events table whose output can be retracted by late events.

Spark's session windows and stream-stream joins rely on a watermark and cannot revise emitted rows.
These jobs instead merge each batch with the stored rows for the affected dates and users.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    lit,
    posexplode,
    when,
)

from waymark.definitions import QUERY_SUBMITTED, RESPONSE_RECEIVED
from waymark.functions.columns import is_event
from waymark.functions.times import day_of
from waymark.operators import assistant, journeys
from waymark.operators.grouping import stack
from waymark.operators.periods import touched_periods
from waymark.operators.skew import salts_for_busy_users
from waymark.sources.batch_tables import INITIAL_BATCH, REMOVED, DatedTable, UpsertTable
from waymark.sources.key_filter import probably_among
from waymark.streaming.runtime import StreamJob


def _of_users(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Prefilter rows to the batch's users to reduce the shuffle. False positives are harmless."""
    return probably_among(stored_df, batch_df, ["user_id"])


class Visits(StreamJob):
    """Sessionize each user's events by inactivity gap. Late events can extend or merge visits."""

    caches_batch = False
    _SCHEMA = (
        "user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "n_events bigint, ai_queries bigint, start_date date, end_date date"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = journeys.VISIT_GAP_SECONDS,
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        keys = ["user_id", "started_at"]
        self.table = UpsertTable(
            spark, f"{folder}/visits", self._SCHEMA, keys, sort_by="end_date"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("user_id", "event_ts", "event_name")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Scan the events only once: the cached spans also identify the affected dates and users.
        new_spans = journeys.activity_spans(batch_df, self.gap_seconds).persist()
        try:
            self.table.write(self._changes(new_spans), batch_id)
        finally:
            new_spans.unpersist()

    def _stored_near(self, new_spans: DataFrame) -> DataFrame:
        """Return a superset of the stored visits that could merge with the new spans."""
        if self.table.last_batch() == INITIAL_BATCH:
            return self.table.read()
        # A span is shorter than the gap, so the margins around its two endpoints cover it.
        endpoints = new_spans.select(
            explode(array("started_at", "ended_at")).alias("event_ts")
        )
        # A visit's end never decreases, even in a tombstone, so this never returns a stale version.
        overlaps = touched_periods(endpoints, self.gap_seconds).overlap(
            "start_date", "end_date"
        )
        return self.table.read(lambda df: _of_users(df.filter(overlaps), new_spans))

    def _changes(self, new_spans: DataFrame) -> DataFrame:
        """Return the visits that the new spans create, extend or supersede."""
        stored = self._stored_near(new_spans)
        incoming = new_spans.withColumn("fresh", lit(True))
        spans = journeys.with_visit_start(stack(stored, incoming), self.gap_seconds)

        # Every span is aggregated into its visit. A stored span that no longer starts a visit
        # also emits a tombstone keyed by its old start time to delete that row.
        superseded = col("fresh").isNull() & (col("started_at") != col("visit_start"))
        starts = array_compact(
            array("visit_start", when(superseded, col("started_at")))
        )
        return (
            spans.select("*", posexplode(starts).alias("role", "start"))
            .groupBy("user_id", col("start").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("n_events").alias("n_events"),
                F.sum("ai_queries").alias("ai_queries"),
                bool_or(col("role") > 0).alias(REMOVED),
                bool_or("fresh").alias("fresh"),
            )
            .filter(col("fresh") | col(REMOVED))
            .drop("fresh")
            .withColumns(
                {"start_date": day_of("started_at"), "end_date": day_of("ended_at")}
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("start_date", "end_date")


class UnansweredQueries(StreamJob):
    """Raise an alert for every AI query with no response in its session within the timeout.

    The alert is written in the query's batch and retracted if a matching response arrives later.
    """

    _SESSION = "user_id string, session_id string"
    _RESPONSES = f"{_SESSION}, event_ts timestamp_ntz"
    _ALERTS = f"ingest_seq bigint, {_SESSION}, query_ts timestamp_ntz, event_date date"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within_seconds: int = assistant.RESPONSE_TIMEOUT_SECONDS,
    ):
        super().__init__(spark, folder)
        self.within_seconds = within_seconds
        self.responses = DatedTable(spark, f"{folder}/responses", self._RESPONSES)
        self.table = UpsertTable(
            spark,
            f"{folder}/alerts",
            self._ALERTS,
            ["ingest_seq"],
            sort_by="event_date",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        ai_events = stream.filter(is_event(QUERY_SUBMITTED, RESPONSE_RECEIVED))
        return ai_events.select(
            "ingest_seq", *assistant.SESSION_KEYS, "event_ts", "event_name"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        responses = assistant.select_ai_responses(batch_df).withColumn(
            "event_date", day_of("event_ts")
        )
        self.responses.write(responses, batch_id)
        periods = touched_periods(batch_df, self.within_seconds)
        alerts = self.table.read(
            lambda df: _of_users(df.filter(periods.contain()), batch_df)
        )
        new_queries = assistant.select_ai_queries(batch_df).withColumn(
            "event_date", day_of("query_ts")
        )
        flagged_queries = assistant.with_answered(
            stack(alerts.withColumn(REMOVED, lit(True)), new_queries).fillna(
                False, [REMOVED]
            ),
            _of_users(self.responses.read(periods.days()), batch_df),
            salts_for_busy_users(batch_df),
            self.within_seconds,
        )
        # Delete alerts for queries that are now answered; insert alerts for new unanswered queries.
        changes = flagged_queries.filter(col("answered") == col(REMOVED)).drop(
            "answered"
        )
        self.table.write(changes, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("event_date")
