"""Skew-resistant running sums that spread large keys across multiple tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
)

from waymark.sources.scratch import materialize


def with_range_slices(df: DataFrame, key: str, order: str) -> DataFrame:
    """Range-partition evenly by ``key`` and ``order``, and add the partition ID as ``slice``.

    A large key may span several partitions.
    """
    return materialize(
        df.repartitionByRange(key, order).withColumn("slice", spark_partition_id())
    )


def with_running_sums(
    sliced: DataFrame, key: str, order: str, **terms: Column
) -> DataFrame:
    """Add each term's inclusive running sum per key to the output of ``with_range_slices``.

    Windows run within each partition. Only a partition's last key can continue into the next, so
    the totals carried across boundaries need just one row per partition and are broadcast.
    """
    totals = sliced.groupBy("slice", key).agg(
        *[F.sum(term).alias(n) for n, term in terms.items()]
    )
    carry_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = totals.select(
        "slice",
        key,
        count("*").over(carry_window).alias("n_earlier"),
        struct(*[F.sum(name).over(carry_window).alias(name) for name in terms]).alias(
            "carried"
        ),
    ).filter(col("n_earlier") > 0)

    window = Window.partitionBy("slice", key).orderBy(order)
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.withColumns(
            {name: F.sum(term).over(window) for name, term in terms.items()}
        )
        .join(broadcast(carry_df), ["slice", key], "left")
        .withColumns({n: col(n) + coalesce(col("carried")[n], lit(0)) for n in terms})
        .select(*sliced.columns, *terms)
    )
