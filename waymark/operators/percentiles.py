"""Exact percentiles of high-cardinality data that is too large for a single task."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, struct, when


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    bucket_widths: Sequence[int],
) -> DataFrame:
    """Compute ``n_values`` and the named percentiles per group, interpolated at ``p * (n - 1)``.

    ``histogram`` has one row per group and integer value in ``value_col``, with its frequency in
    ``weight_col``. It is scanned twice. Counts are rolled up into buckets of the first width,
    those buckets into buckets of the next width, and so on. The search then runs from coarse to
    fine and sorts only buckets containing a target rank, so the rows per task are bounded by the
    bucket width or the number of top-level buckets in a group.
    """
    counts = histogram.filter(col(value_col).isNotNull()).select(
        struct(*keys).alias("group"),
        col(value_col).alias("value"),
        col(weight_col).alias("weight"),
    )
    positions = {name: (col("n_values") - 1) * p for name, p in quantiles.items()}

    def interpolate(pos: Column) -> Column:
        low, high = (
            F.min(when(col("through") > rank, col("value")))
            for rank in (floor(pos), ceil(pos))
        )
        return low + (high - low) * (pos - floor(pos))

    return (
        _find_bracketing_values(counts, positions.values(), bucket_widths)
        .groupBy("group", "n_values")
        .agg(*[interpolate(pos).alias(name) for name, pos in positions.items()])
        .select("group.*", "n_values", *quantiles)
    )


def _find_bracketing_values(
    counts: DataFrame, positions: Collection[Column], widths: Sequence[int]
) -> DataFrame:
    """Return the rows that bracket the target rank positions.

    ``before`` and ``through`` hold the group's cumulative weight excluding and including the row.
    """
    if widths:
        bucket = floor(col("value") / widths[0])
        bucket_counts = counts.groupBy("group", bucket.alias("value")).agg(
            F.sum("weight").alias("weight")
        )
        target_buckets = _find_bracketing_values(
            bucket_counts, positions, widths[1:]
        ).select(
            "group",
            col("value").alias("bucket"),
            col("before").alias("offset"),
            "n_values",
        )
        window = Window.partitionBy("group", "bucket")
        candidates = counts.withColumn("bucket", bucket).join(
            target_buckets, ["group", "bucket"]
        )
    else:
        window = Window.partitionBy("group")
        candidates = counts.withColumns(
            {"offset": lit(0), "n_values": F.sum("weight").over(window)}
        )
    start_rank = col("before")
    end_rank = col("through")
    conditions = [
        (ceil(pos) >= start_rank) & (floor(pos) < end_rank) for pos in positions
    ]
    cumulative_weight = F.sum("weight").over(window.orderBy("value"))
    return (
        candidates.withColumn("through", col("offset") + cumulative_weight)
        .withColumn("before", end_rank - col("weight"))
        .filter(reduce(or_, conditions))
    )
