"""Parquet table definitions. Table ``NAME`` is stored at ``FOLDER/NAME.parquet``."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from waymark.sources import files, schemas

# The stored clean events are partitioned by this derived column.
EVENT_MONTH = "event_month"


class MissingInputError(FileNotFoundError):
    """Raised when a job's input has not been produced yet."""


@contextmanager
def explaining_absence(what: str, path: str, made_by: str) -> Iterator[None]:
    """Convert Spark's PATH_NOT_FOUND error into a MissingInputError naming the producer."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(
            f"{what} is missing at {path}; it is made by {made_by}"
        ) from None


def file_name(name: str) -> str:
    """Return the name of a table's Parquet file or directory."""
    return f"{name}.parquet"


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table under ``folder``."""
    return f"{str(folder).rstrip('/')}/{file_name(name)}"


@dataclass(frozen=True)
class Table:
    """A table's name, declared schema and upstream producer."""

    name: str
    schema: str
    made_by: str

    def path(self, folder: str) -> str:
        """Return the table's path under ``folder``."""
        return table_path(folder, self.name)

    def exists(self, spark: SparkSession, folder: str) -> bool:
        """Return whether the table exists in ``folder``."""
        return files.exists(spark, self.path(folder))

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table with its declared schema, raising MissingInputError if it is missing."""
        with explaining_absence(f"table {self.name}", self.path(folder), self.made_by):
            return spark.read.schema(self.schema).parquet(self.path(folder))


_ETL_SOURCE = "the ETL job (python -m waymark etl)"

USERS = Table("app_users", schemas.USERS, "the app's account export")
EVENTS = Table("app_events", schemas.EVENTS, "the event collector's export")
USER_REVISIONS = Table(
    "user_revisions", schemas.USER_REVISIONS, "the nightly account export"
)
USER_LINES = Table("user_lines", schemas.EXPORT_LINES, "the app's CSV export")
EVENT_LINES = Table("event_lines", schemas.EXPORT_LINES, "the app's CSV export")
EVENT_KINDS = Table(
    "event_kinds", schemas.EVENT_KINDS, "the owners of the tracking plan"
)
FUNNEL_STEPS = Table(
    "funnel_steps", schemas.FUNNEL_STEPS, "the analysts who define funnels"
)
ROADMAP_IDEAS = Table(
    "roadmap_ideas", schemas.ROADMAP_IDEAS, "the analysts who keep the backlog"
)
ACQUISITION_SPEND = Table(
    "acquisition_spend", schemas.ACQUISITION_SPEND, "the marketing ledger"
)

CLEAN_EVENTS = Table("clean_events", schemas.EVENTS, _ETL_SOURCE)
DAILY_ACTIVITY = Table("user_daily_activity", schemas.DAILY_ACTIVITY, _ETL_SOURCE)
USER_FEATURES = Table("user_features", schemas.USER_FEATURES, _ETL_SOURCE)
# Cleaning may drop the most recently received row, so its arrival time is stored separately.
LAST_ARRIVAL = Table("last_arrival", schemas.ARRIVALS, _ETL_SOURCE)
PROCESSED_TABLES = (CLEAN_EVENTS, DAILY_ACTIVITY, USER_FEATURES, LAST_ARRIVAL)


@dataclass(frozen=True)
class ProcessedTables:
    """Reader for the ETL job's output tables in a folder."""

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        """Return whether the ETL output exists. Raises if an update is running or has failed."""
        if files.is_updating(self.spark, self.folder):
            raise MissingInputError(
                f"a job into {self.folder} is running or has failed"
            )
        return CLEAN_EVENTS.exists(self.spark, self.folder)

    def clean_events(self) -> DataFrame:
        """Read the clean events without the partition column."""
        return CLEAN_EVENTS.read(self.spark, self.folder).drop(EVENT_MONTH)

    def user_daily_activity(self) -> DataFrame:
        """Read the daily activity table."""
        return DAILY_ACTIVITY.read(self.spark, self.folder)

    def user_features(self) -> DataFrame:
        """Read the user features table."""
        return USER_FEATURES.read(self.spark, self.folder)

    def arrivals(self) -> DataFrame:
        """Read the arrival time of the most recently received raw event."""
        return LAST_ARRIVAL.read(self.spark, self.folder)
