"""Per-user and per-day feature tables used by most other analyses.

Events are aggregated per user before being joined to the users table. Map-side partial aggregation
limits skew, so even an account with a third of all events contributes only one row to the join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    collect_set,
    count_distinct,
    count_if,
    date_add,
    lit,
    size,
    sort_array,
)

from waymark.definitions import (
    ASSISTANT_OPENED,
    DOCUMENT_UPLOADED,
    ONBOARDING_COMPLETED,
    PROJECT_CREATED,
    QUERY_SUBMITTED,
    RESPONSE_RATED,
    SUBSCRIPTION_STARTED,
)
from waymark.functions.columns import alias_columns, count_rows, is_event, is_true
from waymark.functions.times import day_of

# Map each feature column to the event it flags or counts.
MILESTONES = {
    "activated": ONBOARDING_COMPLETED,
    "ai_adopter": ASSISTANT_OPENED,
    "subscribed": SUBSCRIPTION_STARTED,
}
QUERY_COUNT = {"ai_query_count": QUERY_SUBMITTED}
AI_COUNTS = {**QUERY_COUNT, "ai_rating_count": RESPONSE_RATED}
WORK_COUNTS = {"n_projects": PROJECT_CREATED, "n_documents": DOCUMENT_UPLOADED}


def event_flag_aggregates(events_by_column: Mapping[str, str]) -> dict[str, Column]:
    """Return aggregate expressions that flag whether each event occurred."""
    return {
        column: count > 0
        for column, count in event_count_aggregates(events_by_column).items()
    }


def event_count_aggregates(events_by_column: Mapping[str, str]) -> dict[str, Column]:
    """Return aggregate expressions that count the occurrences of each event."""
    return {
        column: count_if(is_event(name)) for column, name in events_by_column.items()
    }


def active_dates() -> Column:
    """Return an aggregate of distinct event dates. Clean events span at most 3,653 dates."""
    return collect_set(day_of("event_ts"))


def active_on_day(day: int) -> Column:
    """Return whether a user's ``active_dates`` contains the date ``day`` days after signup."""
    return is_true(array_contains("active_dates", date_add("signup_date", day)))


def join_event_aggregates(
    users: DataFrame,
    events: DataFrame,
    aggregates: Mapping[str, Column],
    keep_unknown: bool = False,
) -> DataFrame:
    """Join per-user event ``aggregates`` to users, filling null numbers and flags with 0 and false.

    With ``keep_unknown``, user IDs found only in the events are included too. The added
    ``registered`` column is false for those IDs.
    """
    result = users.withColumn("registered", lit(True))
    if aggregates:
        per_user = events.groupBy("user_id").agg(*alias_columns(aggregates))
        result = result.join(per_user, "user_id", "full" if keep_unknown else "left")
    fill_cols = ["registered", *aggregates]
    return result.fillna(0, fill_cols).fillna(False, fill_cols)


def join_event_flags_and_counts(
    users: DataFrame,
    events: DataFrame,
    flags: Mapping[str, str],
    counts: Mapping[str, str] | None = None,
    keep_unknown: bool = False,
) -> DataFrame:
    """Join flags and counts using :func:`join_event_aggregates`, reading only the named events."""
    counts = counts or {}
    relevant_events = events.filter(
        is_event(*sorted({*flags.values(), *counts.values()}))
    )
    return join_event_aggregates(
        users,
        relevant_events,
        event_flag_aggregates(flags) | event_count_aggregates(counts),
        keep_unknown,
    )


def user_features(
    users: DataFrame, events: DataFrame, only: Sequence[str] = ()
) -> DataFrame:
    """Add milestone flags and AI usage counts to users; ``only`` selects a subset of features."""
    flags, counts = (
        {
            column: name
            for column, name in feature_group.items()
            if column in only or not only
        }
        for feature_group in (MILESTONES, AI_COUNTS)
    )
    return join_event_flags_and_counts(users, events, flags, counts).select(
        *users.columns, *flags, *counts
    )


def event_features(events: DataFrame) -> DataFrame:
    """Compute the flags and counts of :func:`user_features` for user IDs with a relevant event.

    Supports both batch and streaming input.
    """
    relevant_events = events.filter(is_event(*MILESTONES.values(), *AI_COUNTS.values()))
    return relevant_events.groupBy("user_id").agg(
        *alias_columns(
            event_flag_aggregates(MILESTONES) | event_count_aggregates(AI_COUNTS)
        )
    )


def segmentation_features(users: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the per-user milestone flags and usage counts used for segmentation."""
    aggregates = {
        **event_flag_aggregates(MILESTONES),
        **event_count_aggregates(AI_COUNTS),
        "n_sessions": count_distinct("session_id"),
        "n_events": count_rows(),
        "n_active_days": size(active_dates()).cast("long"),
        **event_count_aggregates(WORK_COUNTS),
    }
    return join_event_aggregates(users, events, aggregates).select(
        *users.columns, *aggregates
    )


def user_daily_activity(events: DataFrame) -> DataFrame:
    """Count events with a non-null ID, distinct sessions and AI queries per user and date."""
    return events.groupBy("user_id", day_of("event_ts").alias("activity_date")).agg(
        F.count("event_id").alias("n_events"),
        count_distinct("session_id").alias("n_sessions"),
        count_if(is_event(QUERY_SUBMITTED)).alias("ai_events"),
    )


def to_user_activity(events: DataFrame) -> DataFrame:
    """Project events to ``user_id, activity_date``, the key columns of the daily activity table."""
    return events.select("user_id", day_of("event_ts").alias("activity_date"))


def collect_active_dates(activity: DataFrame) -> DataFrame:
    """Collect each user's distinct ``active_dates`` in ascending order.

    Each array holds at most 3,653 dates, regardless of event volume.
    """
    dates = sort_array(collect_set("activity_date"))
    return activity.groupBy("user_id").agg(dates.alias("active_dates"))
