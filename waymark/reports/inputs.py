"""Report input tables, read from storage if materialized and otherwise derived from raw data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from waymark.operators import cleaning, features
from waymark.operators.skew import salted_join, salts_for_busy_users
from waymark.plans.incremental import IncrementalTables
from waymark.sources import tables
from waymark.sources.schemas import USER_COLUMNS


@dataclass(frozen=True)
class Scope:
    """A data folder filtered to users of the given devices. Any report accepts it as ``data_dir``.

    Events are cleaned before the scope is applied, so a duplicate is still dropped when its first
    delivery belongs to an out-of-scope user.
    """

    data_dir: str
    devices: Sequence[str]

    def __post_init__(self) -> None:
        if not self.devices or isinstance(self.devices, str):
            raise ValueError("choose a list of at least one device")


DataDir = str | Scope


class Inputs:
    """Table accessors for a raw, processed or incrementally merged data folder."""

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self.spark = spark
        self.scope = data_dir if isinstance(data_dir, Scope) else None
        self.data_dir = self.scope.data_dir if self.scope else data_dir
        store_classes = (tables.ProcessedTables, IncrementalTables)
        stores = (store_class(spark, self.data_dir) for store_class in store_classes)
        self.store = next((store for store in stores if store.exists()), None)

    def read(self, table: tables.Table) -> DataFrame:
        """Read a stored table, ignoring the scope."""
        return table.read(self.spark, self.data_dir)

    @cached_property
    def users(self) -> DataFrame:
        """One row per user."""
        users_df = self.store.user_features() if self.store else self.read(tables.USERS)
        return self._on_devices(users_df).select(*USER_COLUMNS)

    @cached_property
    def raw_events(self) -> DataFrame:
        """Raw events including duplicates, filtered to in-scope users if a scope is set."""
        raw_df = self.read(tables.EVENTS)
        return self._of_users(raw_df, like=raw_df)

    @cached_property
    def events(self) -> DataFrame:
        """Cleaned events, for reports that read only a few columns."""
        return self._clean_events(narrow=True)

    @cached_property
    def whole_events(self) -> DataFrame:
        """The same rows as ``events``, for jobs that write or return all columns."""
        return self._clean_events(narrow=False)

    @cached_property
    def daily_activity(self) -> DataFrame:
        """Event, session and AI query counts per user and day."""
        if not self.store:
            return features.user_daily_activity(self.events)
        daily_df = self.store.user_daily_activity()
        return (
            daily_df.join(self.users, "user_id", "left_semi")
            if self.scope
            else daily_df
        )

    @cached_property
    def activity(self) -> DataFrame:
        """Activity dates per user. May contain duplicates."""
        if self.store:
            return self.daily_activity.select("user_id", "activity_date")
        return features.to_user_activity(self.events)

    @cached_property
    def last_arrival(self) -> DataFrame:
        """One row with the latest ``received_at`` across all raw events, ignoring the scope."""
        arrivals = self.store.arrivals() if self.store else self.read(tables.EVENTS)
        return cleaning.last_arrival(arrivals)

    @cached_property
    def horizon(self) -> Column:
        """The ingestion high-water mark (latest ``received_at``) as a literal column."""
        max_received_at = self.last_arrival.select(
            col("received_at").cast("string")
        ).first()[0]
        return lit(max_received_at).cast("timestamp_ntz")

    def features(self, *feature_names: str) -> DataFrame:
        """Return users with at least the requested features, or all features if none are given."""
        if self.store:
            return self._on_devices(self.store.user_features())
        return features.user_features(self.users, self.events, only=feature_names)

    def _clean_events(self, narrow: bool) -> DataFrame:
        source_df = (
            self.store.clean_events() if self.store else self.read(tables.EVENTS)
        )
        clean_df = source_df if self.store else cleaning.clean_events(source_df, narrow)
        return self._of_users(clean_df, like=source_df)

    def _on_devices(self, users: DataFrame) -> DataFrame:
        return (
            users.filter(col("device").isin(*self.scope.devices))
            if self.scope
            else users
        )

    def _of_users(self, events: DataFrame, like: DataFrame) -> DataFrame:
        """Filter events to the scope. Skew is measured on ``like``, which is cheaper to read."""
        if not self.scope:
            return events
        user_ids = self.users.select("user_id")
        salts = salts_for_busy_users(like)
        return salted_join(user_ids, events, ["user_id"], "inner", salts).select(
            *events.columns
        )
