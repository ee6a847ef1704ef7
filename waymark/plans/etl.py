"""Batch ETL job that builds the three processed tables from raw users and events."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, when

from waymark.functions.columns import count_rows
from waymark.functions.times import start_of_month
from waymark.operators import cleaning, features
from waymark.operators.grouping import stack
from waymark.reports import sql_fragments as sql
from waymark.session import map_concurrently, sortable_splits
from waymark.sources import files, tables
from waymark.sources.schemas import DAILY_KEY
from waymark.sources.scratch import create_scratch_folder


def clean_events_writer(events: DataFrame) -> DataFrameWriter:
    """Return a writer that partitions clean events by month and sorts each file by event name.

    This enables partition pruning on month and data skipping on event name via Parquet statistics.
    Rows are not repartitioned, which avoids a shuffle and skew from high-volume months.
    Each task sorts all its rows, so write within :func:`waymark.session.sortable_splits`.
    """
    return (
        events.withColumn(tables.EVENT_MONTH, start_of_month("event_ts"))
        .sortWithinPartitions(tables.EVENT_MONTH, "event_name")
        .write.partitionBy(tables.EVENT_MONTH)
        .option("compression", files.COMPACT_CODEC)
    )


def daily_activity_writer(daily_activity: DataFrame) -> DataFrameWriter:
    """Return a writer that clusters daily activity by user (at most 3,653 rows per user).

    Repeated IDs compress well, and downstream aggregations by user shuffle about one row per
    user instead of one per user-day.
    """
    by_user = daily_activity.repartition("user_id").sortWithinPartitions(*DAILY_KEY)
    return by_user.write.option("compression", files.COMPACT_CODEC)


def write_tables(
    users: DataFrame, events: DataFrame, last_arrival: DataFrame, folder: str
) -> None:
    """Write clean events, then read them back to build the derived tables.

    ``folder`` must not already contain the tables.
    """
    spark = events.sparkSession
    with sortable_splits(spark):
        clean_events_writer(events).parquet(tables.CLEAN_EVENTS.path(folder))
    stored_events = tables.CLEAN_EVENTS.read(spark, folder)
    writers = {
        tables.DAILY_ACTIVITY: daily_activity_writer(
            features.user_daily_activity(stored_events)
        ),
        tables.USER_FEATURES: features.user_features(users, stored_events).write,
        tables.LAST_ARRIVAL: last_arrival.write,
    }
    map_concurrently(
        spark, lambda table: writers[table].parquet(table.path(folder)), writers
    )


def write_processed_tables(users: DataFrame, raw: DataFrame, output_dir: str) -> None:
    """Write clean events, daily activity and user features, overwriting any previous output.

    Writes are staged, so existing tables stay readable until all new ones are complete and are
    preserved if the run fails.
    """
    names = [tables.file_name(table.name) for table in tables.PROCESSED_TABLES]
    with files.replacing(raw.sparkSession, output_dir, names) as staging:
        write_tables(
            users, cleaning.clean_events(raw), cleaning.last_arrival(raw), staging
        )


def row_counts(users: DataFrame, raw: DataFrame, output_dir: str) -> DataFrame:
    """Return the input, written and removed row counts for each processed table."""
    spark = raw.sparkSession
    sources = {
        tables.CLEAN_EVENTS: raw,
        tables.DAILY_ACTIVITY: tables.CLEAN_EVENTS.read(spark, output_dir),
        tables.USER_FEATURES: users,
    }
    counts = [
        table.read(spark, output_dir)
        .agg(
            count_rows().alias("rows_written"),
            count_distinct("user_id").alias("n_users"),
        )
        .withColumn("table_name", lit(table.name))
        .withColumn("rows_in", source.agg(count_rows()).scalar())
        for table, source in sources.items()
    ]
    is_clean_events = col("table_name") == tables.CLEAN_EVENTS.name
    rows_removed = when(is_clean_events, col("rows_in") - col("rows_written"))
    return stack(*counts).select(
        "table_name",
        "rows_in",
        "rows_written",
        rows_removed.alias("rows_removed"),
        "n_users",
    )


def etl_processed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the nightly job: write the three processed tables and return their row counts."""
    output_dir = output_dir or create_scratch_folder(spark, "etl")
    users = tables.USERS.read(spark, data_dir)
    raw = tables.EVENTS.read(spark, data_dir)
    write_processed_tables(users, raw, output_dir)
    return row_counts(users, raw, output_dir)


ETL_PROCESSED_TABLES_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}
SELECT 'clean_events' AS table_name, (SELECT count(*) FROM app_events) AS rows_in,
    count(*) AS rows_written, (SELECT count(*) FROM app_events) - count(*) AS rows_removed,
    count(DISTINCT user_id) AS n_users
FROM clean
UNION ALL
SELECT 'user_daily_activity', count(*), count(DISTINCT (user_id, event_ts::DATE)), NULL,
    count(DISTINCT user_id)
FROM clean
UNION ALL
SELECT 'user_features', count(*), count(*), NULL, count(DISTINCT user_id) FROM app_users
"""
