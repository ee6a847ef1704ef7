"""Skew handling: detect users with a large share of rows and join their events with salting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from waymark.functions.columns import count_rows, literal_map
from waymark.functions.ratios import percent
from waymark.session import get_shuffle_partitions

# Maximum row count for broadcasting a lookup table, assuming narrow rows.
SMALL_TABLE_ROWS = 100_000
MIN_HEAVY_USER_SHARE = 1 / SMALL_TABLE_ROWS
_BUCKETS_PER_HEAVY_USER = 20


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is small, so hot keys do not skew the join.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    is_small = lookup.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS
    return broadcast(lookup) if is_small else lookup


def find_heavy_users(df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return users who account for at least ``min_share`` of the rows with a non-null user ID.

    Two passes keep the shuffle small. The first counts rows per hash bucket: a heavy user's bucket
    must also meet the threshold, and at most ``1 / min_share`` buckets can. The second computes
    exact counts for the users in those buckets.
    """
    if not MIN_HEAVY_USER_SHARE <= min_share <= 1:
        raise ValueError(f"min_share must lie between {MIN_HEAVY_USER_SHARE} and 1")
    bucket = pmod(xxhash64("user_id"), lit(round(_BUCKETS_PER_HEAVY_USER / min_share)))
    user_ids = df.select("user_id").dropna().withColumn("bucket", bucket)
    bucket_counts = user_ids.groupBy("bucket").count()
    heavy_buckets = bucket_counts.withColumn(
        "total_rows", bucket_counts.agg(F.sum("count")).scalar()
    )
    heavy_buckets = heavy_buckets.filter(col("count") / col("total_rows") >= min_share)
    return (
        user_ids.join(broadcast(heavy_buckets), "bucket")
        .groupBy("user_id")
        .agg(
            count_rows().alias("estimated_rows"),
            F.max("total_rows").alias("total_rows"),
        )
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
        .withColumnRenamed("candidate", "user_id")
        .withColumn("share_pct", percent("estimated_rows", "total_rows"))
    )


def salts_for_busy_users(events: DataFrame) -> dict[str, int]:
    """Return the salt count for each user with more events than an average shuffle partition.

    The result size is bounded by the number of shuffle partitions. Event counts are exact and
    use map-side aggregation.
    """
    n_partitions = get_shuffle_partitions(events.sparkSession)
    counts = events.select("user_id").dropna().groupBy("user_id").count()
    n_salts = ceil(n_partitions * col("count") / counts.agg(F.sum("count")).scalar())
    return dict(
        counts.select("user_id", n_salts.alias("n")).filter(col("n") > 1).collect()
    )


def salted_join(
    lookup: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    how: str,
    salts: Mapping[str, int],
) -> DataFrame:
    """Join a lookup table with one row per key to events. The join keys must include ``user_id``.

    ``salts`` maps each skewed user to the number of salt values to spread their events over. Only
    those users' ``lookup`` rows are replicated. A left join keeps every replica.
    """
    if not salts:
        return lookup.join(events, list(keys), how)
    n_salts = coalesce(try_element_at(literal_map(salts), col("user_id")), lit(1))
    salted_lookup = lookup.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    salted_events = events.withColumn("salt", pmod(F.hash("ingest_seq"), n_salts))
    return salted_lookup.join(salted_events, [*keys, "salt"], how).drop("salt")
