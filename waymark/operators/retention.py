"""User retention by days or weeks since signup.

``activity`` is any table of ``user_id, activity_date``, with or without duplicates: the daily
activity table, or clean events passed through :func:`waymark.operators.features.to_user_activity`.
Denominators come from the users table, so they include users who never returned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    datediff,
    desc,
    element_at,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from waymark.definitions import ALL_SEGMENTS
from waymark.functions.columns import count_rows
from waymark.functions.ratios import percent
from waymark.functions.times import month_label, start_of_week, weeks_between
from waymark.operators.features import (
    MILESTONES,
    active_dates,
    active_on_day,
    join_event_aggregates,
    collect_active_dates,
    event_flag_aggregates,
)
from waymark.operators.grouping import (
    SEGMENT_KEYS,
    explode_segments,
    require_columns,
    stack,
)

RETENTION_DAYS = (1, 7, 14, 30)
ASSOCIATION_NOTE = (
    "Observational comparison, not causal: users put themselves in these cohorts, "
    "so the cohorts may differ in other ways."
)


def retention_curve(
    users: DataFrame, activity: DataFrame, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute day-N retention (active exactly N days after signup) for each N in ``days``."""
    if not days:
        raise ValueError("choose at least one day")
    points = [
        struct(
            lit(day).alias("day"), count_if(active_on_day(day)).alias("retained_users")
        )
        for day in days
    ]
    return (
        users.join(collect_active_dates(activity), "user_id", "left")
        .agg(count_rows().alias("n_users"), array(*points).alias("points"))
        .select("n_users", inline("points"))
        .withColumn("retention_pct", percent("retained_users", "n_users", 2))
        .drop("n_users")
    )


def active_weeks() -> Column:
    """Return the distinct zero-based weeks since signup covered by a user's ``active_dates``."""
    weeks = transform("active_dates", lambda date: weeks_between("signup_date", date))
    return F.filter(array_distinct(weeks), lambda week: week >= 0)


def _weekly_retention(
    users: DataFrame, activity: DataFrame, cohort_cols: list[str]
) -> DataFrame:
    cohort_sizes = users.groupBy(*cohort_cols).agg(count_rows().alias("cohort_size"))
    return (
        users.join(collect_active_dates(activity), "user_id")
        .select(*cohort_cols, explode(active_weeks()).alias("weeks_since_signup"))
        .groupBy(*cohort_cols, "weeks_since_signup")
        .agg(count_rows().alias("active_users"))
        .join(cohort_sizes, cohort_cols)
    )


def cohort_retention(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute weekly retention for each monthly signup cohort."""
    cohort_users = users.withColumn("cohort_month", month_label("signup_date"))
    return (
        _weekly_retention(cohort_users, activity, ["cohort_month"])
        .withColumn("retention_pct", percent("active_users", "cohort_size", 2))
        .orderBy("cohort_month", "weeks_since_signup")
    )


def channel_cohort_retention(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute weekly retention by acquisition channel and signup week.

    Counts are exact. Weeks since signup are known only after the join with the users table, when
    there is already one row per user, so a sketch would save nothing.
    """
    cohort_cols = ["acquisition_channel", "cohort_week"]
    cohort_users = users.dropna(subset=["acquisition_channel"]).withColumn(
        "cohort_week", start_of_week("signup_date")
    )
    return (
        _weekly_retention(cohort_users, activity, cohort_cols)
        .select(*cohort_cols, "weeks_since_signup", "cohort_size", "active_users")
        .withColumn("retention_pct", percent("active_users", "cohort_size"))
    )


def with_retention(users: DataFrame, events: DataFrame, day: int) -> DataFrame:
    """Add milestone flags and a ``retained`` flag for activity exactly ``day`` days after signup."""
    aggs = {**event_flag_aggregates(MILESTONES), "active_dates": active_dates()}
    return join_event_aggregates(users, events, aggs).withColumn(
        "retained", active_on_day(day)
    )


def behavioural_cohorts(
    users: DataFrame, events: DataFrame, day: int = 30
) -> DataFrame:
    """Compute day-N retention split by AI adoption and, separately, by activation."""
    cohorts = [
        when(col(flag), f"{flag}=True").otherwise(f"{flag}=False")
        for flag in ("ai_adopter", "activated")
    ]
    return (
        with_retention(users, events, day)
        .select(explode(array(*cohorts)).alias("cohort"), "retained")
        .groupBy("cohort")
        .agg(
            lit(day).alias("day"),
            count_rows().alias("n_users"),
            percent(count_if("retained"), count_rows(), 2).alias("retention_pct"),
            lit(ASSOCIATION_NOTE).alias("note"),
        )
    )


def retention_by_segment(
    users: DataFrame,
    activity: DataFrame,
    segment_by: Sequence[str] = ALL_SEGMENTS,
    last_day: int = 30,
) -> DataFrame:
    """Compute day-N and rolling (active on or after day N) retention curves per segment.

    Each user is counted once on their last active day. A reverse cumulative sum of those counts
    gives the surviving users without generating a row for every user and day.
    """
    require_columns(users, segment_by)
    if last_day < 1:
        raise ValueError("last_day must be at least 1")
    days_since_signup = transform(
        "active_dates", lambda date: datediff(date, "signup_date")
    )
    active_day = col("active_day")
    daily_counts = (
        users.join(collect_active_dates(activity), "user_id")
        .withColumn(
            "final_day", datediff(element_at("active_dates", -1), "signup_date")
        )
        .withColumn("active_day", explode(days_since_signup))
        .filter(active_day >= 1)
        .groupBy(*segment_by, least(active_day, lit(last_day)).alias("day"))
        .agg(
            count_if(active_day <= last_day).alias("retained_users"),
            count_if(active_day == col("final_day")).alias("last_seen"),
        )
    )
    segment_sizes = (
        users.groupBy(*segment_by)
        .agg(count_rows().alias("n_users"))
        .withColumn("day", explode(sequence(lit(1), lit(last_day))))
    )
    count_cols = ["n_users", "retained_users", "last_seen"]
    reverse_window = Window.partitionBy(*SEGMENT_KEYS).orderBy(desc("day"))
    return (
        explode_segments(
            stack(daily_counts, segment_sizes).fillna(0, count_cols), segment_by
        )
        .groupBy(*SEGMENT_KEYS, "day")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumn("surviving_users", F.sum("last_seen").over(reverse_window))
        .withColumn("retention_pct", percent("retained_users", "n_users", 2))
        .drop("last_seen")
    )
