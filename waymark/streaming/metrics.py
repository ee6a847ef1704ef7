"""Streaming jobs that incrementally compute metrics from the clean events table.

Distinct counts are computed by counting each key's first occurrence, so no state row holds a set
and each batch updates only the keys it contains.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, window

from waymark.definitions import (
    ARMS,
    COST_PER_QUERY_USD,
    FUNNEL_STAGES,
    QUERY_SUBMITTED,
    RESPONSE_RECEIVED,
)
from waymark.functions.columns import alias_columns, count_rows, is_event
from waymark.functions.times import day_of, interval_seconds, start_of_week
from waymark.operators import experiments, features
from waymark.operators.features import AI_COUNTS, MILESTONES
from waymark.operators.grouping import stack
from waymark.sources import files, schemas
from waymark.sources.batch_tables import (
    INITIAL_BATCH,
    AppendTable,
    CounterTable,
    UpsertTable,
)
from waymark.streaming.runtime import StreamJob, deduplicate_stream


class DailyActivity(StreamJob):
    """Count events, sessions and AI queries per user and event date, including late events."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = CounterTable(
            spark,
            f"{folder}/user_daily_activity",
            schemas.DAILY_ACTIVITY,
            schemas.DAILY_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        keys = self.table.keys
        events = stream.withColumn("activity_date", day_of("event_ts"))
        sessions = deduplicate_stream(
            events.dropna(subset=["session_id"]), [*keys, "session_id"]
        )
        return stack(
            events.select(
                *keys,
                col("event_id").isNotNull().alias("n_events"),
                is_event(QUERY_SUBMITTED).alias("ai_events"),
            ),
            sessions.select(*keys, lit(True).alias("n_sessions")),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = [
            count_if(name).alias(name)
            for name in ("n_events", "n_sessions", "ai_events")
        ]
        self.table.write(batch_df.groupBy(*self.table.keys).agg(*counts), batch_id)


class NorthStar(StreamJob):
    """Compute the exact number of distinct users with an AI response in each week."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "week_start date, north_star_wau bigint"
        self.table = CounterTable(
            spark, f"{folder}/north_star", schema, ["week_start"], snapshot_every=1
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        responses = stream.filter(is_event(RESPONSE_RECEIVED))
        weekly_responses = responses.withColumn("week_start", start_of_week("event_ts"))
        return deduplicate_stream(weekly_responses, ["week_start", "user_id"]).drop(
            "user_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        wau_increments = batch_df.groupBy("week_start").agg(
            count_rows().alias("north_star_wau")
        )
        self.table.write(wau_increments, batch_id)


def _get_or_create_user_snapshot(users: DataFrame, folder: str) -> DataFrame:
    """Return the job's user snapshot, writing it on the first run.

    Numerators and denominators must cover the same users, even if a restart finds new accounts.
    """
    spark = users.sparkSession
    path = f"{folder}/population"
    files.write_once(spark, path, users.write.parquet)
    return spark.read.schema(users.schema).parquet(path)


class UserFeatures(StreamJob):
    """Upsert changed milestone flags and AI counts for the users in the initial snapshot."""

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        self.users = _get_or_create_user_snapshot(users, folder)
        self.table = UpsertTable(
            spark, f"{folder}/user_features", schemas.USER_FEATURES, ["user_id"]
        )

    def prepare(self) -> None:
        flags = dict.fromkeys(MILESTONES, lit(False))
        counts = dict.fromkeys(AI_COUNTS, lit(0).cast("long"))
        self.table.write(self.users.withColumns(flags | counts), INITIAL_BATCH)

    def transform(self, stream: DataFrame) -> DataFrame:
        return features.event_features(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(self.users.join(batch_df, "user_id"), batch_id)


class ExperimentMonitor(StreamJob):
    """Track each arm's funnel for the initial user snapshot, with lift and z-statistic per stage."""

    STAGES = FUNNEL_STAGES[1:]
    _SCHEMA = (
        "stage string, n_control bigint, n_treatment bigint, reached_control bigint, "
        "reached_treatment bigint, absolute_lift_pp double, z_stat double"
    )

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        self.users = _get_or_create_user_snapshot(
            users.select("user_id", "experiment_group"), folder
        )
        self.table = UpsertTable(
            spark,
            f"{folder}/experiment_monitor",
            self._SCHEMA,
            ["stage"],
            snapshot_every=1,
        )

    def prepare(self) -> None:
        initial_progress = self.users.withColumn("reached", lit(False))
        counts = initial_progress.agg(*alias_columns(experiments.arm_counts("reached")))
        stages = explode(lit(list(self.STAGES)))
        self._publish(counts.withColumn("stage", stages), INITIAL_BATCH)

    def transform(self, stream: DataFrame) -> DataFrame:
        stage_events = stream.filter(is_event(*self.STAGES)).withColumnRenamed(
            "event_name", "stage"
        )
        return deduplicate_stream(stage_events, ["user_id", "stage"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        reached = {
            f"k_{arm}": F.sum(f"reached_{arm}") + count_if(experiments.in_arm(arm))
            for arm in ARMS
        }
        sizes = {name: F.sum(name) for name in experiments.ARM_SIZES}
        conversions = self.users.join(batch_df, "user_id")
        counts = (
            stack(conversions, self.table.read())
            .groupBy("stage")
            .agg(*alias_columns(sizes | reached))
        )
        self._publish(counts, batch_id)

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        result = experiments.with_two_proportion_test(counts).select(
            "stage",
            *experiments.ARM_SIZES,
            *[col(f"k_{arm}").alias(f"reached_{arm}") for arm in ARMS],
            "absolute_lift_pp",
            "z_stat",
        )
        self.table.write(result, batch_id)


class AiSpend(StreamJob):
    """Aggregate AI queries, distinct users and cost over 24-hour windows sliding every 6 hours.

    A query received more than 72 hours after its event time goes to the ``late`` table and is
    excluded from all windows. Lateness depends only on the row, not on micro-batch boundaries.
    """

    MAX_DELAY_SECONDS = 72 * 3600
    _SCHEMA = (
        "window_start timestamp_ntz, window_end timestamp_ntz, ai_queries bigint, "
        "n_users bigint, ai_cost_usd decimal(28, 8)"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cost_per_query: float = COST_PER_QUERY_USD,
    ):
        super().__init__(spark, folder)
        self.cost_per_query = Decimal(str(cost_per_query))
        self.late = AppendTable(spark, f"{folder}/late_queries", schemas.EVENTS)
        keys = ["window_start", "window_end"]
        self.table = CounterTable(
            spark, f"{folder}/ai_spend", self._SCHEMA, keys, snapshot_every=1
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        queries = stream.filter(is_event(QUERY_SUBMITTED))
        is_late = col("received_at") > col("event_ts") + interval_seconds(
            self.MAX_DELAY_SECONDS
        )
        windowed = queries.filter(~is_late).select(
            window("event_ts", "24 hours", "6 hours"), "user_id"
        )
        distinct_users = deduplicate_stream(windowed, ["window", "user_id"])
        return stack(
            queries.filter(is_late),
            windowed.select("window", lit(True).alias("is_query")),
            distinct_users.select("window", lit(True).alias("is_newcomer")),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time = col("window").isNotNull()
        self.late.write(
            batch_df.filter(~on_time).drop("window", "is_query", "is_newcomer"),
            batch_id,
        )
        cost = count_if("is_query") * lit(self.cost_per_query)
        spend = (
            batch_df.filter(on_time)
            .groupBy(
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
            )
            .agg(
                count_if("is_query").alias("ai_queries"),
                count_if("is_newcomer").alias("n_users"),
                cost.cast("decimal(28, 8)").alias("ai_cost_usd"),
            )
        )
        self.table.write(spend, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "ai_cost_usd", col("ai_cost_usd").cast("double")
        )
