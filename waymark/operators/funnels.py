"""Funnel analysis: user counts, conversion rates and drop-off per stage.

Stages are counted independently, except in :func:`ordered_funnel`: a user counts toward a stage
regardless of when its event occurred, so conversion can exceed 100%. Signups are counted from the
users table when one is provided, because a signup event can be lost but an account record cannot.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_distinct,
    count_if,
    first,
    get,
    inline,
    lag,
    lit,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from waymark.definitions import ALL_SEGMENTS, FUNNEL_STAGES, SIGNUP
from waymark.functions.columns import alias_columns, count_rows, is_event
from waymark.functions.ratios import percent
from waymark.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    start_of_day,
)
from waymark.operators.features import (
    event_flag_aggregates,
    join_event_flags_and_counts,
)
from waymark.operators.grouping import (
    SEGMENT_KEYS,
    create_single_row_df,
    require_columns,
    aggregate_by_segment,
)
from waymark.operators.ordering import EVENT_ORDER, with_next_event_times
from waymark.operators.percentiles import exact_percentiles
from waymark.sources.scratch import materialize

# The search for the median wait time narrows by hour, then by second, then by microsecond.
_WAIT_BUCKET_WIDTHS = (MICROS_PER_SECOND, 3600)
MAX_FILTER_EVENT_NAMES = 1000


def _stage_columns(stages: Sequence[str]) -> dict[str, str]:
    if not stages:
        raise ValueError("a funnel needs at least one stage")
    return {f"stage_{order}": stage for order, stage in enumerate(stages, 1)}


def stage_flags(stages: Sequence[str] = FUNNEL_STAGES) -> dict[str, str]:
    """Map the per-user flag columns counted by :func:`stage_counts` to their event names."""
    return {
        column: stage
        for column, stage in _stage_columns(stages).items()
        if stage != SIGNUP
    }


def stage_counts(stages: Sequence[str] = FUNNEL_STAGES) -> Column:
    """Aggregate per-user stage flags into an array of user counts, one per stage."""
    stage_cols = _stage_columns(stages)
    flags = [
        "registered" if stage == SIGNUP else column
        for column, stage in stage_cols.items()
    ]
    return array(*map(count_if, flags))


def _conversion_rates(
    n_reached: Column, n_previous: Column, n_first: Column
) -> dict[str, Column]:
    return {
        "conversion_from_previous_pct": coalesce(
            percent(n_reached, n_previous, 2), lit(100.0)
        ),
        "conversion_from_start_pct": coalesce(percent(n_reached, n_first, 2), lit(0.0)),
    }


def _build_stage_structs(counts: Column, stages: Sequence[str]) -> Column:
    def build_struct(n_reached: Column, index: Column) -> Column:
        n_previous = get(counts, index - 1)
        return struct(
            (index + 1).alias("stage_order"),
            get(lit(list(stages)), index).alias("stage"),
            n_reached.alias("users_reached"),
            *alias_columns(_conversion_rates(n_reached, n_previous, counts[0])),
            coalesce(n_previous - n_reached, lit(0)).alias("users_lost"),
        )

    return transform(counts, build_struct)


def find_bottleneck_stage(
    counts: Column, stages: Sequence[str] = FUNNEL_STAGES
) -> Column:
    """Return a struct for the stage with the lowest step conversion rate; the earliest on ties."""
    candidates = transform(
        _build_stage_structs(counts, stages),
        lambda stage: struct(
            stage["conversion_from_previous_pct"], stage.alias("record")
        ),
    )
    return array_min(candidates)["record"]


def _explode_stages(
    totals: DataFrame, keys: Sequence[str], stages: Sequence[str]
) -> DataFrame:
    stage_structs = _build_stage_structs(col("stage_counts"), stages)
    return totals.select(*keys, inline(stage_structs)).drop("users_lost")


def _aggregate_stage_counts(
    users: DataFrame,
    events: DataFrame,
    stages: Sequence[str],
    segment_by: Sequence[str],
    overall: bool,
) -> DataFrame:
    require_columns(users, segment_by)
    user_flags = join_event_flags_and_counts(
        users, events, stage_flags(stages), keep_unknown=overall
    )
    return aggregate_by_segment(
        user_flags, segment_by, {"stage_counts": stage_counts(stages)}, overall
    )


def funnel(
    users: DataFrame, events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Compute user counts and conversion rates per stage.

    User IDs missing from the users table can count toward any stage except signup.
    """
    return _explode_stages(
        _aggregate_stage_counts(users, events, stages, (), overall=True), (), stages
    )


def funnel_by_segment(
    users: DataFrame,
    events: DataFrame,
    segment_by: Sequence[str] = ALL_SEGMENTS,
    stages: Sequence[str] = FUNNEL_STAGES,
) -> DataFrame:
    """Compute the funnel for each value of the ``segment_by`` columns in the users table."""
    totals = _aggregate_stage_counts(users, events, stages, segment_by, overall=False)
    return _explode_stages(totals, SEGMENT_KEYS, stages)


def funnel_bottleneck(
    users: DataFrame,
    events: DataFrame,
    segment_by: Sequence[str] = ALL_SEGMENTS,
    stages: Sequence[str] = FUNNEL_STAGES,
) -> DataFrame:
    """Return the lowest-converting stage and its drop-off count, overall and per segment."""
    return (
        _aggregate_stage_counts(users, events, stages, segment_by, overall=True)
        .withColumn("weakest", find_bottleneck_stage(col("stage_counts"), stages))
        .select(*SEGMENT_KEYS, "weakest.*")
        .drop("conversion_from_start_pct")
    )


def event_funnel(
    events: DataFrame,
    group_by: Sequence[str] = (),
    stages: Sequence[str] = FUNNEL_STAGES,
) -> DataFrame:
    """Compute the funnel, including signup, from events alone, optionally grouped by columns."""
    require_columns(events, group_by)
    stage_cols = _stage_columns(stages)
    # Non-funnel events are only needed to preserve their group, so collapse them to one row per group.
    funnel_user_id = when(is_event(*stages), col("user_id"))
    totals = (
        events.dropna(subset=list(group_by))
        .groupBy(*group_by, funnel_user_id)
        .agg(*alias_columns(event_flag_aggregates(stage_cols)))
        .groupBy(*group_by)
        .agg(array(*map(count_if, stage_cols)).alias("stage_counts"))
    )
    return _explode_stages(totals, group_by, stages)


def count_users_by_event(events: DataFrame, event_names: DataFrame) -> DataFrame:
    """Count distinct users (``audience``) per event name, covering at least ``event_names``.

    Up to :data:`MAX_FILTER_EVENT_NAMES` names are pushed down as a scan filter. Above that limit,
    all event names are counted.
    """
    names = [
        name
        for (name,) in event_names.dropna().distinct().take(MAX_FILTER_EVENT_NAMES + 1)
    ]
    use_filter = len(names) <= MAX_FILTER_EVENT_NAMES
    relevant_events = events.filter(
        is_event(*names) if use_filter else col("event_name").isNotNull()
    )
    return relevant_events.groupBy("event_name").agg(
        count_distinct("user_id").alias("audience")
    )


def custom_funnels(users: DataFrame, events: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute all funnels in ``steps`` (``funnel_name, step_no, event_name``) in a single pass."""
    signups = users.agg(lit(SIGNUP).alias("event_name"), count_rows().alias("audience"))
    non_signup_events = events.filter(~is_event(SIGNUP))
    user_counts = count_users_by_event(
        non_signup_events, steps.select("event_name")
    ).unionByName(signups)
    window = Window.partitionBy("funnel_name").orderBy("step_no")
    n_reached = coalesce("audience", lit(0))
    n_previous = lag(n_reached).over(window)
    n_first = first(n_reached).over(window)
    return steps.join(user_counts, "event_name", "left").select(
        "funnel_name",
        row_number().over(window).alias("stage_order"),
        col("event_name").alias("stage"),
        n_reached.alias("users_reached"),
        *alias_columns(_conversion_rates(n_reached, n_previous, n_first)),
    )


def stage_times(
    users: DataFrame, events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Return per-user timestamps ``stage_1``, ``stage_2``, ... for reaching the stages in order.

    The first stage is reached at the start of the signup date. Each later stage is reached at the
    user's earliest matching event at or after the previous stage's timestamp.
    """
    (start_col, _), *later_stages = _stage_columns(stages).items()
    stage_events = events.filter(is_event(*stages[1:])).select(
        "user_id", "event_name", *EVENT_ORDER
    )
    signups = users.select("user_id", start_of_day("signup_date").alias(start_col))
    return with_next_event_times(
        signups, materialize(stage_events), start_col, dict(later_stages)
    )


def ordered_funnel(
    users: DataFrame, events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Compute the funnel in chronological order, with the exact median time between stages."""
    wait_times = [micros_between(*pair) for pair in pairwise(_stage_columns(stages))]
    histogram = materialize(
        stage_times(users, events, stages)
        .select(posexplode(array(lit(0), *wait_times)).alias("index", "wait"))
        .groupBy("index", "wait")
        .count()
    )
    medians = exact_percentiles(
        histogram, ["index"], "wait", "count", {"wait": 0.5}, _WAIT_BUCKET_WIDTHS
    )
    stage_names = create_single_row_df(users.sparkSession).select(
        posexplode(lit(list(stages))).alias("index", "stage")
    )
    n_reached = coalesce("n_values", lit(0))
    n_previous = lag(n_reached).over(Window.orderBy("index"))
    median_hours = when(col("index") > 0, col("wait") / MICROS_PER_HOUR)
    return stage_names.join(medians, "index", "left").select(
        (col("index") + 1).alias("stage_order"),
        "stage",
        n_reached.alias("users_reached"),
        percent(n_reached, n_previous).alias("conversion_from_previous_pct"),
        median_hours.alias("median_hours_from_previous"),
    )
