"""Update the processed tables incrementally with each load instead of rebuilding them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from waymark.functions.columns import alias_columns, total
from waymark.operators import cleaning, features
from waymark.operators.features import AI_COUNTS, MILESTONES
from waymark.operators.grouping import stack
from waymark.operators.periods import with_sorted_event_date, touched_periods
from waymark.session import map_concurrently
from waymark.sources import files, schemas, tables
from waymark.sources.batch_tables import INITIAL_BATCH, AppendTable, UpsertTable
from waymark.sources.key_filter import probably_among
from waymark.sources.key_ledger import KeyLedger, open_ledger
from waymark.sources.loads import split_into_loads
from waymark.sources.scratch import materialize, create_scratch_folder


def _deduplicate_new_events(raw: DataFrame, ledger: KeyLedger) -> DataFrame:
    """Return the first ingested row for each event ID that is not in the ledger.

    Only potential duplicate IDs are compared, and only rows likely to be kept are shuffled in
    full, so neither a new nor a replayed load needs a full shuffle. The compared IDs and retained
    sequence numbers each feed a filter and a join, so they are materialized to avoid rescans.
    """
    unique, candidates = ledger.split(raw, "event_id")
    first_seqs = materialize(
        candidates.groupBy("event_id").agg(F.min("ingest_seq").alias("ingest_seq"))
    )
    new_seqs = materialize(ledger.unseen(first_seqs, "event_id").select("ingest_seq"))
    prefiltered = probably_among(raw, new_seqs, ["ingest_seq"])
    return unique.unionByName(
        cleaning.filter_by_sequence(prefiltered, new_seqs, "ingest_seq")
    )


class IncrementalTables:
    """Incrementally maintained clean events, daily activity and user features in one directory.

    A load is read only to append its deduplicated events. The other two tables are derived from
    the stored events, so an interrupted job catches up on the next call and replaying a load is
    idempotent. Loads must be merged in arrival order, and the account rows from a failed merge
    must be resubmitted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        # Invalid events are stored too, because their IDs are needed to drop later duplicates.
        self._deliveries = AppendTable(
            spark, f"{folder}/first_deliveries", f"{schemas.EVENTS}, event_date date"
        )
        self._daily = UpsertTable(
            spark,
            f"{folder}/user_daily_activity",
            schemas.DAILY_ACTIVITY,
            schemas.DAILY_KEY,
        )
        self._features = UpsertTable(
            spark, f"{folder}/user_features", schemas.USER_FEATURES, ["user_id"]
        )
        self._arrivals = AppendTable(spark, f"{folder}/last_arrivals", schemas.ARRIVALS)

    def exists(self) -> bool:
        """Return whether any load has been merged. Raises if the latest merge is incomplete."""
        last_batch = self._deliveries.n_batches() - 1
        if (
            last_batch >= 0
            and min(self._daily.last_batch(), self._features.last_batch()) < last_batch
        ):
            raise tables.MissingInputError(
                f"a merge into {self.folder} is running or has failed"
            )
        return last_batch >= 0

    def arrivals(self) -> DataFrame:
        """Return the arrival time of the last raw event in each load."""
        return self._arrivals.read()

    def clean_events(self) -> DataFrame:
        """Return the clean events from all merged loads."""
        return (
            self._deliveries.read().filter(cleaning.is_valid_event()).drop("event_date")
        )

    def user_daily_activity(self) -> DataFrame:
        """Return the current daily activity."""
        return self._daily.read()

    def user_features(self) -> DataFrame:
        """Return the current user features. Unregistered IDs are tracked but hidden until signup."""
        return self._features.read().filter(col("signup_date").isNotNull())

    def merge(self, accounts: DataFrame, raw: DataFrame) -> None:
        """Merge one load of raw events and upsert new or changed account rows.

        Unchanged account rows are safe to include. Existing rows are prefiltered by the load's
        keys, so sort and shuffle volume scales with the load rather than the full history.
        """
        self._arrivals.write(cleaning.last_arrival(raw), self._arrivals.n_batches())
        batch = self._deliveries.n_batches()
        with open_ledger(self.spark, f"{self.folder}/event_ids") as ledger:
            self._enter_stored_ids(ledger)
            self._deliveries.write(
                with_sorted_event_date(_deduplicate_new_events(raw, ledger)), batch
            )
        change_builders = {
            self._daily: self._changed_days,
            self._features: partial(self._changed_users, accounts),
        }

        def upsert_changes(table: UpsertTable) -> None:
            table.write(change_builders[table](self._pending(table)), batch)

        map_concurrently(self.spark, upsert_changes, change_builders)

    def _enter_stored_ids(self, ledger: KeyLedger) -> None:
        """Add stored event IDs to the ledger. An empty directory marks each completed batch."""
        marker_dir = f"{self.folder}/event_ids_entered/"
        for batch in range(
            files.count_numbered_paths(self.spark, marker_dir),
            self._deliveries.n_batches(),
        ):
            ledger.add(self._deliveries.read([batch]), "event_id")
            files.make_folder(self.spark, f"{marker_dir}{batch}")

    def _pending(self, table: UpsertTable) -> DataFrame:
        """Return the clean events not yet applied to ``table``."""
        pending_batches = range(table.last_batch() + 1, self._deliveries.n_batches())
        return self._deliveries.read(pending_batches).filter(cleaning.is_valid_event())

    def _changed_days(self, new: DataFrame) -> DataFrame:
        """Recompute user-days with new events, since distinct session counts are not additive."""
        if self._daily.last_batch() == INITIAL_BATCH:
            # On the initial load all stored events are new, so there is no history to scan.
            return features.user_daily_activity(new)
        date_filter = touched_periods(new).contain()
        date_events = self._deliveries.read().filter(
            date_filter & cleaning.is_valid_event()
        )
        user_day_events = probably_among(date_events, new, ["user_id", "event_date"])
        # False positives are harmless: the entire user-day passes and is rewritten unchanged.
        return features.user_daily_activity(user_day_events)

    def _changed_users(self, accounts: DataFrame, new: DataFrame) -> DataFrame:
        """Return updated features for users with new events or a new or changed account row."""
        attributes = struct(*schemas.USER_COLUMNS[1:])
        feature_cols = [*MILESTONES, *AI_COUNTS]
        new_features = materialize(features.event_features(new))
        updates = stack(
            accounts.select("user_id", attributes.alias("given")),
            new_features.withColumn("has_events", lit(True)),
        )
        existing = self._features.read(
            lambda df: probably_among(df, updates, ["user_id"])
        )
        aggregations = {
            **{name: F.max(name) for name in ("stored", "has_events")},
            "current": coalesce(F.max("given"), F.max("stored")),
            **{name: count_if(name) > 0 for name in MILESTONES},
            **{name: total(name) for name in AI_COUNTS},
        }
        return (
            stack(
                existing.select("user_id", attributes.alias("stored"), *feature_cols),
                updates,
            )
            .groupBy("user_id")
            .agg(*alias_columns(aggregations))
            .filter(col("has_events") | ~col("current").eqNullSafe(col("stored")))
            .select("user_id", "current.*", *feature_cols)
        )


def incremental_event_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Backfill the incremental tables from stored raw events, and return the daily activity.

    The last load is merged twice to simulate a retry, which must be idempotent.
    """
    store = IncrementalTables(
        spark, output_dir or create_scratch_folder(spark, "incremental")
    )
    users = tables.USERS.read(spark, data_dir)
    loads = split_into_loads(tables.EVENTS.read(spark, data_dir), "ingest_seq", n_loads)
    for load_index, load in enumerate([*loads, loads[-1]]):
        store.merge(users.limit(0) if load_index else users, load)
    return store.user_daily_activity()
