"""Approximate metrics from bounded-size, mergeable sketches, for when exact ones are too costly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from waymark.definitions import ARMS, FUNNEL_STAGES, RESPONSE_RECEIVED
from waymark.functions.columns import alias_columns, count_rows, is_event
from waymark.functions.times import (
    MICROS_PER_HOUR,
    day_of,
    micros_between,
    start_of_day,
    start_of_month,
    start_of_week,
)

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8 %.
HLL_BITS = 14
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def _user_sketch(condition: Column | None = None) -> Column:
    # Hash first: the sketch ignores empty strings, which are valid user IDs.
    id_hash = xxhash64("user_id")
    return hll_sketch_agg(
        id_hash if condition is None else when(condition, id_hash), HLL_BITS
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of active users and users who received an AI response."""
    return events.groupBy(day_of("event_ts").alias("activity_date")).agg(
        _user_sketch().alias("active_users"),
        _user_sketch(is_event(RESPONSE_RECEIVED)).alias("ai_users"),
    )


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week, month and overall by merging the daily sketches."""
    day = col("activity_date")
    periods = {
        "day": day,
        "week": start_of_week(day),
        "month": start_of_month(day),
        "all": lit(None),
    }
    sketch_cols = ("active_users", "ai_users")
    by_grain = explode(map_from_arrays(lit(list(periods)), array(*periods.values())))
    return (
        sketches.select(day, *sketch_cols, by_grain.alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min(day)).alias("period_start"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ],
        )
        .drop("period")
    )


def approx_time_to_stage(
    users: DataFrame, events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES[1:]
) -> DataFrame:
    """Estimate percentiles of the hours from signup to first reaching each stage, per arm."""
    event_ts = col("event_ts")
    first_times = (
        events.filter(is_event(*stages))
        .groupBy("user_id")
        .agg(
            array(*[F.min(when(is_event(stage), event_ts)) for stage in stages]).alias(
                "times"
            )
        )
    )
    by_stage = explode(map_from_arrays(lit(list(stages)), "times"))
    hours = micros_between(start_of_day("signup_date"), "reached_at") / MICROS_PER_HOUR
    quantiles = percentile_approx(
        hours, list(_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentile_cols = {name: quantiles[i] for i, name in enumerate(_PERCENTILES)}
    return (
        users.filter(col("experiment_group").isin(*ARMS))
        .join(first_times, "user_id")
        .select(
            "experiment_group", "signup_date", by_stage.alias("stage", "reached_at")
        )
        .filter(col("reached_at").isNotNull())
        .groupBy("experiment_group", "stage")
        .agg(count_rows().alias("n_users"), *alias_columns(percentile_cols))
    )
