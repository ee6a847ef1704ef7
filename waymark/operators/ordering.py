"""Skew-resistant lookups of preceding and following events in each user's history."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    spark_partition_id,
    struct,
    when,
)

from waymark.functions.columns import alias_columns, is_event, is_true
from waymark.operators.skew import salted_join, salts_for_busy_users
from waymark.session import get_shuffle_partitions
from waymark.sources.scratch import materialize

# Order by the sender's timestamp, breaking ties by ingestion order.
EVENT_ORDER = ("event_ts", "ingest_seq")


def with_preceding_values(
    events: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    reverse: bool = False,
) -> DataFrame:
    """Add each expression's last non-null value among earlier events with the same key.

    With ``reverse``, use the first non-null value among later events instead.

    ``keys`` must include ``user_id``. Most users need only a window function. Skewed users, who
    have more events than an evenly loaded task would process, are range-partitioned.
    """
    salts = salts_for_busy_users(events)
    is_skewed = is_true(col("user_id").isin(*salts))
    unskewed_df = events.filter(~is_skewed).withColumns(
        _preceding_value_columns(keys, values, reverse)
    )
    if not salts:
        return unskewed_df
    return unskewed_df.unionByName(
        _with_preceding_values_by_range(events.filter(is_skewed), keys, values, reverse)
    )


def _preceding_value_columns(
    keys: Sequence[str], values: Mapping[str, Column], reverse: bool
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(
        *map(desc if reverse else asc, EVENT_ORDER)
    )
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: last(value, ignorenulls=True).over(window)
        for name, value in values.items()
    }


def _with_preceding_values_by_range(
    events: DataFrame, keys: Sequence[str], values: Mapping[str, Column], reverse: bool
) -> DataFrame:
    """Range-partition the events evenly and apply the window within each partition.

    Only a partition's last key can continue into the next, so one row per partition is enough to
    carry values across boundaries. That table has one row per shuffle partition and is broadcast.
    """
    direction, last_agg = (desc, F.min) if reverse else (asc, F.max)
    sort_cols = [direction(name) for name in EVENT_ORDER]
    n_partitions = get_shuffle_partitions(events.sparkSession)
    partitioned = events.repartitionByRange(
        n_partitions, *map(direction, keys), *sort_cols
    )
    sliced = materialize(partitioned.withColumn("slice", spark_partition_id()))
    key = struct(*keys)

    def get_last_non_null(value: Column) -> Column:
        sortable = struct(key.alias("key"), *EVENT_ORDER, value.alias("value"))
        return last_agg(when(value.isNotNull(), sortable))

    carry_window = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {
        name: last(name, ignorenulls=True).over(carry_window) for name in values
    }
    carry_df = (
        sliced.groupBy("slice")
        .agg(*[get_last_non_null(value).alias(name) for name, value in values.items()])
        .select("slice", struct(*alias_columns(carry_cols)).alias("carried"))
    )

    def coalesce_with_carry(name: str) -> Column:
        carry = col("carried")[name]
        return coalesce(name, when(carry["key"] == key, carry["value"]))

    return (
        sliced.withColumns(_preceding_value_columns(["slice", *keys], values, reverse))
        .join(broadcast(carry_df), "slice")
        .select(
            *events.columns, *[coalesce_with_carry(name).alias(name) for name in values]
        )
    )


def with_next_event_times(
    anchors: DataFrame, events: DataFrame, start_col: str, steps: Mapping[str, str]
) -> DataFrame:
    """Add the time at which each user reached each successive step, starting from ``start_col``.

    ``steps`` maps output columns to event names. Each column holds the time of the user's earliest
    matching event at or after the previous step. ``anchors`` must have one row per user;
    ``events`` is scanned several times.

    Most users need one shuffle for all steps. Skewed users, who have more events than an evenly
    loaded task would process, use one salted join per step instead.
    """
    salts = salts_for_busy_users(events)
    is_skewed = col("user_id").isin(*salts)
    step_pairs = list(pairwise([start_col, *steps]))

    def get_next_event_time(previous: str, current: str) -> Column:
        is_match = is_event(steps[current]) & (col("event_ts") >= col(previous))
        return F.min(when(is_match, col("event_ts")))

    unskewed_df = anchors.filter(~is_skewed).join(
        events.filter(~is_skewed), "user_id", "left"
    )
    for previous, current in step_pairs:
        step_ts = get_next_event_time(previous, current).over(
            Window.partitionBy("user_id")
        )
        unskewed_df = unskewed_df.withColumn(current, step_ts)
    unskewed_df = unskewed_df.select(*anchors.columns, *steps).distinct()
    if not salts:
        return unskewed_df

    skewed_df = anchors.filter(is_skewed)
    for previous, current in step_pairs:
        candidates = events.filter(is_skewed & is_event(steps[current]))
        skewed_df = (
            salted_join(skewed_df, candidates, ["user_id"], "left", salts)
            .groupBy(*skewed_df.columns)
            .agg(get_next_event_time(previous, current).alias(current))
        )
    return unskewed_df.unionByName(skewed_df)
