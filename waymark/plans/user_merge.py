"""Upsert later account exports into the canonical users table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from waymark.operators.grouping import stack
from waymark.sources import schemas, tables
from waymark.sources.batch_tables import INITIAL_BATCH, AppendTable, UpsertTable
from waymark.sources.key_filter import probably_among
from waymark.sources.loads import split_into_loads
from waymark.sources.scratch import create_scratch_folder

# Cohorts and experiments depend on these columns, so they are immutable once set.
FIXED_AT_SIGNUP = ("signup_date", "experiment_group")
REVISABLE = ("country", "device", "acquisition_channel", "age_group", "plan")
_REQUIRED = ("user_id", "signup_date", "exported_at")


class CanonicalUsers:
    """The canonical users table stored in a folder. Each row records its source revision."""

    def __init__(self, spark: SparkSession, folder: str):
        self._users = UpsertTable(
            spark, f"{folder}/users", schemas.USER_REVISIONS, ["user_id"]
        )
        self._rejected = AppendTable(
            spark,
            f"{folder}/rejected_revisions",
            f"{schemas.USER_REVISIONS}, reason string",
        )

    def start_from(self, users: DataFrame) -> None:
        """Write the initial users, unless the table is already initialized."""
        self._users.write(users, INITIAL_BATCH)

    def read(self) -> DataFrame:
        """Return one row per user with the current ``revision_id`` (null if never revised)."""
        return self._users.read().select(*schemas.USER_COLUMNS, "revision_id")

    def rejected(self) -> DataFrame:
        """Return the distinct rejected revisions with their rejection reasons."""
        return self._rejected.read().distinct()

    def merge(self, revisions: DataFrame) -> None:
        """Upsert one load of revisions. Loads must be merged in arrival order.

        The latest export across all loads takes precedence, with ties broken by latest arrival.
        Merging a load is therefore idempotent.
        """
        batch_id = self._users.last_batch() + 1
        rejection_reason = coalesce(
            *[when(col(name).isNull(), f"missing_{name}") for name in _REQUIRED]
        )
        rejected_df = revisions.withColumn("reason", rejection_reason).dropna(
            subset=["reason"]
        )
        self._rejected.write(rejected_df, self._rejected.n_batches())

        valid_df = revisions.dropna(subset=list(_REQUIRED))
        # False positives from the key filter are harmless: those users are rewritten unchanged.
        existing_df = self._users.read(
            lambda df: probably_among(df, valid_df, ["user_id"])
        )
        # Nulls sort first, so any revision supersedes an unrevised user, and an existing row
        # (null arrival) sorts before all incoming revisions.
        merged_df = (
            stack(existing_df, valid_df.withColumn("arrival", col("revision_id")))
            .groupBy("user_id")
            .agg(
                F.min(struct("arrival", *FIXED_AT_SIGNUP)).alias("earliest"),
                F.max(struct("exported_at", "revision_id", *REVISABLE)).alias("winner"),
            )
            .select("user_id", "earliest.*", "winner.*")
            .drop("arrival")
        )
        self._users.write(merged_df, batch_id)


def user_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 2
) -> DataFrame:
    """Initialize the users table, upsert all revisions one load at a time, and return the table."""
    users = CanonicalUsers(spark, output_dir or create_scratch_folder(spark, "users"))
    users.start_from(tables.USERS.read(spark, data_dir))
    revisions = tables.USER_REVISIONS.read(spark, data_dir)
    for load in split_into_loads(revisions, "revision_id", n_loads):
        users.merge(load)
    return users.read()


USER_UPSERT_SQL = """
WITH versions AS (
    SELECT * FROM user_revisions
    WHERE user_id IS NOT NULL AND signup_date IS NOT NULL AND exported_at IS NOT NULL
    UNION ALL BY NAME SELECT * FROM app_users
)
SELECT user_id, first(signup_date) OVER arrival AS signup_date,
    country, device, acquisition_channel, age_group,
    first(experiment_group) OVER arrival AS experiment_group, plan, revision_id
FROM versions
WINDOW arrival AS (PARTITION BY user_id ORDER BY revision_id NULLS FIRST)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY exported_at DESC NULLS LAST, revision_id DESC
) = 1
"""
