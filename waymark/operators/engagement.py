"""Engagement metrics: the north star metric, rolling active users and growth accounting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from waymark.definitions import QUERY_SUBMITTED, RESPONSE_RECEIVED
from waymark.functions.columns import alias_columns, count_rows, is_event, total
from waymark.functions.ratios import percent
from waymark.functions.times import start_of_week
from waymark.operators.features import collect_active_dates

# Trailing window length for each active user metric, in days.
TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def north_star(events: DataFrame) -> DataFrame:
    """Count distinct users who received an AI response in each week (Monday to Sunday)."""
    week_label = concat_ws("/", "week_start", date_add("week_start", 6))
    return (
        events.filter(is_event(RESPONSE_RECEIVED))
        .groupBy(start_of_week("event_ts").alias("week_start"))
        .agg(count_distinct("user_id").alias("north_star_wau"))
        .select("week_start", week_label.alias("week_label"), "north_star_wau")
        .orderBy("week_start")
    )


def north_star_paired(events: DataFrame) -> DataFrame:
    """Count weekly north star users and the subset whose response follows a query that week."""
    event_ts = col("event_ts")
    return (
        events.filter(is_event(QUERY_SUBMITTED, RESPONSE_RECEIVED))
        .groupBy(start_of_week(event_ts).alias("week_start"), "user_id")
        .agg(
            F.min(when(is_event(QUERY_SUBMITTED), event_ts)).alias("first_query"),
            F.max(when(is_event(RESPONSE_RECEIVED), event_ts)).alias("last_response"),
        )
        .filter(col("last_response").isNotNull())
        .groupBy("week_start")
        .agg(
            count_rows().alias("north_star_wau"),
            count_if(col("first_query") <= col("last_response")).alias("paired_wau"),
        )
    )


def _count_by_previous_active_date(activity: DataFrame) -> DataFrame:
    """Count users by active ``date`` and their ``previous`` active date."""
    return (
        collect_active_dates(activity)
        .select("active_dates", posexplode("active_dates").alias("place", "date"))
        .groupBy("date", get("active_dates", col("place") - 1).alias("previous"))
        .agg(count_rows().alias("n_users"))
    )


def rolling_active_users(activity: DataFrame) -> DataFrame:
    """Compute exact DAU, trailing 7-day WAU and trailing 30-day MAU for each date with activity.

    Each user's active date emits +1 on that date or when their previous active date leaves the
    window, whichever is later, and -1 when it leaves the window itself. Cumulative sums of these
    deltas, over one row per date, give distinct counts without exploding each activity row 30 times.
    """
    deltas = []
    for name, days in TRAILING_DAYS.items():
        entry_date = greatest("date", date_add("previous", days))
        for date, sign in ((entry_date, 1), (date_add("date", days), -1)):
            delta = {"activity_date": date, "measure": lit(name), "sign": lit(sign)}
            deltas.append(struct(*alias_columns(delta)))
    user_delta = col("sign") * col("n_users")
    cumulative_window = Window.orderBy("activity_date")
    return (
        _count_by_previous_active_date(activity)
        .select("n_users", inline(array(*deltas)))
        .groupBy("activity_date")
        .agg(
            *[
                total(when(col("measure") == name, user_delta)).alias(name)
                for name in TRAILING_DAYS
            ]
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in TRAILING_DAYS}
        )
        .filter(col("dau") > 0)
        .withColumn("stickiness_pct", percent("dau", "mau"))
    )


def growth_accounting(activity: DataFrame) -> DataFrame:
    """Split weekly active users into new, retained and resurrected, and count lapsed users."""
    weekly_activity = activity.withColumn(
        "activity_date", start_of_week("activity_date")
    )
    gap_days = datediff("date", "previous")
    is_active_week = col("week_start") == col("date")

    def count_users_where(condition: Column) -> Column:
        return total(when(condition, col("n_users")))

    retained = count_users_where(is_active_week & (gap_days == 7))
    return (
        _count_by_previous_active_date(weekly_activity)
        .withColumn("week_start", explode(array("date", date_add("date", 7))))
        .groupBy("week_start")
        .agg(
            count_users_where(is_active_week).alias("active_users"),
            count_users_where(is_active_week & gap_days.isNull()).alias("new_users"),
            retained.alias("retained_users"),
            count_users_where(is_active_week & (gap_days > 7)).alias(
                "resurrected_users"
            ),
            (count_users_where(~is_active_week) - retained).alias("lapsed_users"),
        )
    )
