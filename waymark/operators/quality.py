"""Event data quality: internal consistency and checks against the users table and tracking plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from waymark.definitions import SUBSCRIPTION_CANCELLED, SUBSCRIPTION_STARTED
from waymark.functions.columns import alias_columns, count_rows, is_event, total
from waymark.functions.ratios import percent
from waymark.functions.times import day_of
from waymark.operators.cleaning import has_valid_timestamp
from waymark.operators.grouping import combine_summaries, stack
from waymark.operators.ordering import EVENT_ORDER
from waymark.operators.skew import broadcast_if_small

DEFECTS = (
    "duplicate_events",
    "missing_user_ids",
    "invalid_timestamps",
    "events_before_signup",
)
# Below this daily volume, random variation alone can halve or double a count.
MIN_DAILY_EVENTS = 30
BASELINE_WEEKS = 4


def count_defects(
    users: DataFrame, raw: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count raw rows and row-level defects, overall or by ``group_cols``.

    Rows are pre-aggregated by user and date before the join with the users table.
    """
    counts = {
        "total_events": count_rows(),
        "missing_user_ids": count_if(col("user_id").isNull()),
        "invalid_timestamps": count_if(~has_valid_timestamp()),
    }
    n_before_signup = when(col("event_date") < col("signup_date"), col("total_events"))
    return (
        raw.groupBy(*group_cols, "user_id", day_of("event_ts").alias("event_date"))
        .agg(*alias_columns(counts))
        .join(users.select("user_id", "signup_date"), "user_id", "left")
        .groupBy(*group_cols)
        .agg(
            *[total(name).alias(name) for name in counts],
            total(n_before_signup).alias("events_before_signup"),
        )
    )


def quality_report(users: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of raw rows that fail each check.

    A row can fail several checks, so the counts may not sum to the rows removed by cleaning.
    """
    id_count = raw.select("event_id").distinct().agg(count_rows().alias("distinct_ids"))
    metrics = [col("total_events")]
    for defect in DEFECTS:
        metrics += [
            col(defect),
            percent(defect, "total_events", 3).alias(f"{defect}_pct"),
        ]
    return (
        combine_summaries(count_defects(users, raw), id_count)
        .withColumn("duplicate_events", col("total_events") - col("distinct_ids"))
        .select(*metrics)
    )


def event_consistency(
    users: DataFrame, events: DataFrame, event_kinds: DataFrame
) -> DataFrame:
    """Count clean events with unknown values, bad timestamps or a wrong arm per received date."""
    planned = broadcast_if_small(
        event_kinds.select("event_name", lit(True).alias("planned"))
    )
    accounts = users.select(
        "user_id",
        "signup_date",
        col("experiment_group").alias("assigned_group"),
        lit(True).alias("registered"),
    )

    def count_events_where(condition: Column) -> Column:
        return total(when(condition, col("n_events")))

    metrics = {
        "n_events": total("n_events"),
        "unknown_user": count_events_where(col("registered").isNull()),
        "unknown_event_name": total("unknown_event_name"),
        "before_signup": count_events_where(col("event_date") < col("signup_date")),
        "after_arrival": total("after_arrival"),
        "group_mismatch": count_events_where(
            col("experiment_group") != col("assigned_group")
        ),
    }
    return (
        events.join(planned, "event_name", "left")
        .groupBy(
            "user_id",
            "experiment_group",
            day_of("received_at").alias("received_date"),
            day_of("event_ts").alias("event_date"),
        )
        .agg(
            count_rows().alias("n_events"),
            count_if(col("planned").isNull()).alias("unknown_event_name"),
            count_if(col("event_ts") > col("received_at")).alias("after_arrival"),
        )
        .join(accounts, "user_id", "left")
        .groupBy("received_date")
        .agg(*alias_columns(metrics))
    )


def impossible_sequences(events: DataFrame, event_kinds: DataFrame) -> DataFrame:
    """Find each user's events that first occur before, or without, their prerequisite event."""
    rules = event_kinds.filter(col("prerequisite").isNotNull())
    rule_events = rules.select(
        "event_name",
        "prerequisite",
        explode(array_distinct(array("event_name", "prerequisite"))).alias("observed"),
    )

    def get_first_timestamp(event_col: str) -> Column:
        return F.min(when(col("observed") == col(event_col), col("event_ts")))

    violation = when(col("prerequisite_ts").isNull(), "missing").when(
        col("prerequisite_ts") > col("first_ts"), "out_of_order"
    )
    return (
        events.groupBy("user_id", col("event_name").alias("observed"))
        .agg(F.min("event_ts").alias("event_ts"))
        .join(broadcast_if_small(rule_events), "observed")
        .groupBy("user_id", "event_name", "prerequisite")
        .agg(
            get_first_timestamp("event_name").alias("first_ts"),
            get_first_timestamp("prerequisite").alias("prerequisite_ts"),
        )
        .withColumn("problem", violation)
        .dropna(subset=["first_ts", "problem"])
    )


def plan_reconciliation(users: DataFrame, events: DataFrame) -> DataFrame:
    """Find users whose stored plan does not match their latest billing event.

    Enterprise plans are sold outside the app and are not checked.
    """
    latest_billing = (
        events.filter(is_event(SUBSCRIPTION_STARTED, SUBSCRIPTION_CANCELLED))
        .groupBy("user_id")
        .agg(F.max(struct(*EVENT_ORDER, "event_name")).alias("last"))
    )
    expected = when(col("last.event_name") == SUBSCRIPTION_STARTED, "pro").otherwise(
        "free"
    )
    plan = col("plan")
    return (
        users.join(latest_billing, "user_id", "left")
        .filter(plan.isNull() | ~plan.isin(expected, "enterprise"))
        .select(
            "user_id",
            "plan",
            expected.alias("expected_plan"),
            col("last.event_name").alias("last_event_name"),
            col("last.event_ts").alias("last_event_ts"),
        )
    )


def event_volume_alerts(
    raw: DataFrame, events: DataFrame, event_kinds: DataFrame
) -> DataFrame:
    """Flag anomalies in clean event volume per received date for each event in the tracking plan.

    The baseline is the median for the same weekday over the previous four weeks. A date spine
    covers the full range of ``raw`` received dates, so days with a total outage are also checked.
    """
    received_date = day_of("received_at")
    keys = ["event_name", "received_date"]
    all_dates = raw.agg(sequence(F.min(received_date), F.max(received_date))).scalar()
    date_spine = event_kinds.select("event_name", all_dates.alias("days")).select(
        "event_name", explode("days").alias("received_date"), lit(True).alias("planned")
    )
    daily_counts = events.groupBy(
        "event_name", received_date.alias("received_date")
    ).count()

    window = Window.partitionBy("event_name").orderBy("received_date")
    lags = [
        lag("n_events", 7 * week).over(window) for week in range(1, BASELINE_WEEKS + 1)
    ]
    sorted_lags = sort_array(array(*lags))
    median = (
        sorted_lags[(BASELINE_WEEKS - 1) // 2] + sorted_lags[BASELINE_WEEKS // 2]
    ) / 2
    actual = col("n_events")
    expected = col("expected_events")
    status = (
        when(expected.isNull(), "no_history")
        .when(greatest(actual, expected) < MIN_DAILY_EVENTS, "too_few")
        .when(actual < expected / 2, "drop")
        .when(actual > expected * 2, "spike")
        .otherwise("normal")
    )
    return (
        stack(date_spine, daily_counts)
        .groupBy(*keys)
        .agg(total("count").alias("n_events"), bool_or("planned").alias("planned"))
        .filter("planned")
        .withColumn("expected_events", when(lags[-1].isNotNull(), median))
        .select(*keys, actual, expected, status.alias("status"))
    )
