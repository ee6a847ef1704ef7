"""Top-level KPIs for acquisition, activation, engagement, monetisation and AI usage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    grouping_id,
    lit,
    size,
    when,
)

from waymark.definitions import TRAIT_SEGMENTS
from waymark.functions.columns import alias_columns
from waymark.functions.ratios import percent, ratio
from waymark.operators.economics import usage_aggregates
from waymark.operators.features import (
    MILESTONES,
    QUERY_COUNT,
    active_dates,
    join_event_aggregates,
    event_count_aggregates,
    event_flag_aggregates,
)
from waymark.operators.funnels import stage_counts, stage_flags, find_bottleneck_stage
from waymark.operators.grouping import require_columns


def _kpi_columns() -> dict[str, Column]:
    return {
        "new_users": col("n_users"),
        "onboarding_completion_rate_pct": percent("n_activated", "n_users", 2),
        "dau_avg": col("dau_avg"),
        "ai_interactions_per_user": ratio("n_queries", "n_users", 2),
        "ai_adoption_pct": percent("n_adopters", "n_users", 2),
        "free_to_paid_conversion_pct": percent("n_subscribers", "n_users", 2),
        "avg_ai_queries_per_adopter": ratio("n_adopter_queries", "n_adopters", 2),
    }


def _build_user_and_activity_rows(
    users: DataFrame,
    events: DataFrame,
    flags: Mapping[str, str],
    dimensions: Sequence[str] = (),
    keep_unknown: bool = False,
) -> DataFrame:
    """Build one row per user with flags and query count, plus one per user and ``activity_date``.

    Activity rows are null except for the date and ``dimensions``. This lets a single aggregation
    compute both user-level metrics and daily active users from one pass over the events.
    """
    aggregates = {**event_flag_aggregates(flags), **event_count_aggregates(QUERY_COUNT)}
    per_user = join_event_aggregates(
        users, events, aggregates | {"dates": active_dates()}, keep_unknown
    )
    dates = concat(array(lit(None)), coalesce("dates", array()))
    user_level_cols = {
        name: when(col("activity_date").isNull(), col(name))
        for name in ("user_id", "registered", *aggregates)
    }
    exploded = per_user.withColumn("activity_date", explode(dates))
    return exploded.select(
        *dimensions, "activity_date", *alias_columns(user_level_cols)
    )


def _kpi_aggregates() -> list[Column]:
    dau_avg = ratio(count("activity_date"), size(collect_set("activity_date")), 1)
    return alias_columns({**usage_aggregates(), "dau_avg": dau_avg})


def kpi_summary(users: DataFrame, events: DataFrame) -> DataFrame:
    """Return the top-level KPIs in one row. DAU and AI queries include unregistered user IDs."""
    user_activity = _build_user_and_activity_rows(
        users, events, MILESTONES, keep_unknown=True
    )
    return user_activity.agg(*_kpi_aggregates()).select(*alias_columns(_kpi_columns()))


def scoped_kpi(
    users: DataFrame, events: DataFrame, devices: Sequence[str]
) -> DataFrame:
    """Compute the KPIs and the funnel bottleneck for users on the given devices."""
    if not devices:
        raise ValueError("choose at least one device")
    filtered_users = users.filter(col("device").isin(*devices))
    return (
        _build_user_and_activity_rows(
            filtered_users, events, {**MILESTONES, **stage_flags()}
        )
        .agg(*_kpi_aggregates(), stage_counts().alias("stage_counts"))
        .withColumn("weakest", find_bottleneck_stage(col("stage_counts")))
        .select(
            *alias_columns(_kpi_columns()),
            element_at("stage_counts", -1).alias("output_saved_users"),
            col("weakest.stage").alias("bottleneck_stage"),
            col("weakest.conversion_from_previous_pct").alias("bottleneck_pct"),
        )
    )


def kpi_cube(
    users: DataFrame, events: DataFrame, dimensions: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Compute KPIs for every combination of the dimensions, including all subtotals.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over, which distinguishes
    subtotals from null values. The cube expands pre-aggregated rows rather than users or events.
    """
    require_columns(users, dimensions)
    pre_aggregated = (
        _build_user_and_activity_rows(users, events, MILESTONES, dimensions)
        .groupBy(*dimensions, "activity_date")
        .agg(
            count("user_id").alias("n_users"),
            *[count_if(flag).alias(flag) for flag in MILESTONES],
            F.sum("ai_query_count").alias("ai_queries"),
            count("activity_date").alias("active_users"),
        )
    )
    n_users = F.sum("n_users")
    metrics = {
        "n_users": n_users,
        "activated_pct": percent(F.sum("activated"), n_users),
        "ai_adoption_pct": percent(F.sum("ai_adopter"), n_users),
        "subscribed_pct": percent(F.sum("subscribed"), n_users),
        "ai_queries_per_user": ratio(F.sum("ai_queries"), n_users),
        "dau_avg": ratio(F.sum("active_users"), count_distinct("activity_date")),
    }
    return (
        pre_aggregated.cube(*dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), *alias_columns(metrics))
        .select("rolled_up", *dimensions, *metrics)
    )
