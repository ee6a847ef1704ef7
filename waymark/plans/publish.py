"""Publish the processed tables under stable names for SQL users."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit
from pyspark.sql.types import StructType

from waymark.functions.columns import count_rows
from waymark.operators import features
from waymark.operators.grouping import stack
from waymark.reports import sql_fragments as sql
from waymark.reports.inputs import Inputs
from waymark.session import map_concurrently, sortable_splits
from waymark.sources import files
from waymark.sources.scratch import create_scratch_folder

NAMESPACE = "waymark"
PUBLISHED = ("events", "users", "user_features", "user_daily_activity")


def _validate_namespace(namespace: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
        raise ValueError(
            f"a namespace has only letters, digits and underscores: {namespace!r}"
        )
    return namespace


def publish_tables(
    inputs: Inputs, location: str | None = None, namespace: str = NAMESPACE
) -> dict[str, str]:
    """Publish ``users``, ``events``, ``user_features`` and ``user_daily_activity`` to the catalog.

    Data is written under ``location``. Existing tables are replaced only after all four new ones
    are written, so a failed load leaves them readable. Without a location, the data lasts only as
    long as the application, and the namespace is suffixed with ``_trial`` to avoid overwriting
    persistent tables. Returns the qualified name of each table.
    """
    spark = inputs.spark
    if location is None:
        location, namespace = (
            create_scratch_folder(spark, "catalog"),
            f"{namespace}_trial",
        )
    folder = files.qualify_path(
        spark, f"{location}/{_validate_namespace(namespace)}.db"
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {{folder}}", folder=folder
    )
    full_names = {name: f"{namespace}.{name}" for name in PUBLISHED}
    for full_name in full_names.values():
        _require_replaceable(spark, full_name)

    with files.replacing(spark, folder, PUBLISHED) as staging:
        schemas = _write_tables(inputs, staging)
    for name, full_name in full_names.items():
        spark.sql(f"DROP TABLE IF EXISTS {full_name}")
        spark.catalog.createTable(
            full_name, f"{folder}/{name}", "parquet", schemas[name]
        )
    return full_names


def _require_replaceable(spark: SparkSession, full_name: str) -> None:
    """Raise if the table exists and is not external, since dropping it would lose its contents."""
    catalog = spark.catalog
    if (
        catalog.tableExists(full_name)
        and catalog.getTable(full_name).tableType != "EXTERNAL"
    ):
        raise FileExistsError(
            f"{full_name} is not from an earlier load, so it is not replaced"
        )


def _write_tables(inputs: Inputs, folder: str) -> dict[str, StructType]:
    """Write the four tables, cleaning the events only once. Returns their schemas."""
    spark = inputs.spark
    sorted_events = inputs.whole_events.sortWithinPartitions("event_name")
    with sortable_splits(spark):
        sorted_events.write.parquet(f"{folder}/events", compression=files.COMPACT_CODEC)
    events = spark.read.schema(sorted_events.schema).parquet(f"{folder}/events")
    if inputs.store:
        user_features = inputs.features()
        daily = inputs.daily_activity
    else:
        user_features = features.user_features(inputs.users, events)
        daily = features.user_daily_activity(events)
    outputs = {
        "users": inputs.users,
        "user_features": user_features,
        "user_daily_activity": daily,
    }
    map_concurrently(
        spark, lambda name: outputs[name].write.parquet(f"{folder}/{name}"), outputs
    )
    return {name: df.schema for name, df in {"events": events, **outputs}.items()}


def publish_views(
    views: Mapping[str, DataFrame], namespace: str = NAMESPACE
) -> dict[str, str]:
    """Register DataFrames as session-scoped temporary views and return the view names."""
    view_names = {name: f"{_validate_namespace(namespace)}_{name}" for name in views}
    for name, df in views.items():
        df.createOrReplaceTempView(view_names[name])
    return view_names


def sql_tables_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Publish the four tables and query them through the catalog for row and user counts."""
    published = publish_tables(Inputs(spark, data_dir), output_dir, namespace)
    counts = [
        spark.table(full_name).agg(
            lit(name).alias("table_name"),
            count_rows().alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
        )
        for name, full_name in published.items()
    ]
    return stack(*counts)


SQL_TABLES_LOAD_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}
SELECT 'events' AS table_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM clean
UNION ALL
SELECT 'user_daily_activity', count(DISTINCT (user_id, event_ts::DATE)), count(DISTINCT user_id)
FROM clean
UNION ALL
SELECT unnest(['users', 'user_features']), count(*), count(DISTINCT user_id) FROM app_users
"""
