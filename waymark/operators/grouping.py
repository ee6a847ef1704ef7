"""Helpers for computing overall and per-segment aggregates in a single pass over the users."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, first, inline, lit, struct

from waymark.functions.columns import alias_columns

SEGMENT_KEYS = ("segment_col", "segment_value")
OVERALL = "all"


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if any of the segment columns is missing from ``df``."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"cannot segment by {missing_cols}; the columns are {df.columns}"
        )


def is_overall() -> Column:
    """Return whether a row of segment aggregates is the overall total."""
    return col("segment_col") == OVERALL


def _segment(name: str, value: Column) -> list[Column]:
    return [lit(name).alias("segment_col"), value.cast("string").alias("segment_value")]


def explode_segments(
    df: DataFrame, segment_by: Sequence[str], overall: bool = False
) -> DataFrame:
    """Explode each row into one row per segment it belongs to, skipping null segment values."""
    require_columns(df, segment_by)
    segments = [
        struct(*_segment(name, col(name))) for name in dict.fromkeys(segment_by)
    ]
    if overall:
        segments.append(struct(*_segment(OVERALL, lit(OVERALL))))
    if not segments:
        raise ValueError("choose at least one column to segment by")
    return df.select("*", inline(array(*segments))).filter(
        col("segment_value").isNotNull()
    )


def aggregate_by_segment(
    df: DataFrame,
    segment_by: Sequence[str],
    aggregates: Mapping[str, Column],
    overall: bool = False,
) -> DataFrame:
    """Compute ``aggregates`` per segment, plus an ``all``/``all`` row if ``overall`` is set.

    A placeholder row of nulls ensures that the overall row exists even for empty input, so
    ``aggregates`` must ignore that placeholder.
    """
    overall_keys = _segment(OVERALL, lit(OVERALL))
    if overall and not segment_by:
        return df.agg(*overall_keys, *alias_columns(aggregates))
    exploded = explode_segments(df, segment_by, overall)
    if overall:
        exploded = stack(
            exploded, create_single_row_df(df.sparkSession).select(*overall_keys)
        )
    return exploded.groupBy(*SEGMENT_KEYS).agg(*alias_columns(aggregates))


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, numPartitions=1).select()


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = stack(*summaries)
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )
