"""AI assistant cost and subscription revenue metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    last,
    lit,
    months_between,
    product,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from waymark.definitions import (
    ASSISTANT_OPENED,
    COST_PER_QUERY_USD,
    MONTHLY_PRICE_USD,
    QUERY_SUBMITTED,
    RESPONSE_RECEIVED,
    SUBSCRIPTION_CANCELLED,
    SUBSCRIPTION_STARTED,
)
from waymark.functions.columns import (
    alias_columns,
    count_rows,
    is_event,
    is_true,
    total,
)
from waymark.functions.ratios import percent, compute_cost, ratio
from waymark.functions.times import day_of, start_of_month
from waymark.operators.features import (
    AI_COUNTS,
    MILESTONES,
    QUERY_COUNT,
    join_event_flags_and_counts,
)
from waymark.operators.grouping import stack
from waymark.operators.ordering import EVENT_ORDER, with_next_event_times
from waymark.sources.scratch import materialize


def usage_aggregates() -> dict[str, Column]:
    """Return aggregate expressions over per-user event flags and counts.

    User counts include only registered users. ``n_queries`` also includes unregistered users'
    queries, because every query incurs a cost.
    """
    is_registered = col("registered")
    is_adopter = is_registered & col("ai_adopter")
    return {
        "n_users": count_if(is_registered),
        "n_activated": count_if(is_registered & col("activated")),
        "n_adopters": count_if(is_adopter),
        "n_subscribers": count_if(is_registered & col("subscribed")),
        "n_subscribed_adopters": count_if(is_adopter & col("subscribed")),
        "n_queries": total("ai_query_count"),
        "n_adopter_queries": total(when(is_adopter, col("ai_query_count"))),
    }


def ai_feature_report(
    users: DataFrame, events: DataFrame, cost_per_query: float = COST_PER_QUERY_USD
) -> DataFrame:
    """Return a single-row summary of assistant adoption, quality proxies and cost."""
    counts = {**AI_COUNTS, "ai_response_count": RESPONSE_RECEIVED}
    totals = join_event_flags_and_counts(
        users, events, MILESTONES, counts, keep_unknown=True
    ).agg(
        *alias_columns(usage_aggregates()),
        total("ai_response_count").alias("n_responses"),
        total("ai_rating_count").alias("n_ratings"),
    )

    def cost_per(user_count_col: str) -> Column:
        return compute_cost("n_queries", cost_per_query, per=user_count_col, digits=4)

    return totals.select(
        "n_adopters",
        percent("n_adopters", "n_users", 2).alias("ai_adoption_pct"),
        ratio("n_adopter_queries", "n_adopters", 2).alias("avg_queries_per_adopter"),
        col("n_queries").alias("ai_queries_total"),
        col("n_responses").alias("ai_responses_total"),
        percent("n_responses", "n_queries", 2).alias("response_rate_pct"),
        percent("n_ratings", "n_responses", 2).alias("rating_rate_pct"),
        compute_cost("n_queries", cost_per_query, digits=2).alias("total_ai_cost_usd"),
        cost_per("n_users").alias("cost_per_user_usd"),
        cost_per("n_adopters").alias("cost_per_adopter_usd"),
        cost_per("n_subscribed_adopters").alias("cost_per_subscribed_ai_adopter_usd"),
    )


def roi_metrics(
    monthly_price: float = MONTHLY_PRICE_USD, cost_per_query: float = COST_PER_QUERY_USD
) -> dict[str, Column]:
    """Return revenue, cost and ROI expressions over the :func:`usage_aggregates` columns.

    Amounts are rounded to whole cents to match billing.
    """
    revenue_cents = compute_cost(col("n_subscribers") * 100, monthly_price, digits=0)
    cost_cents = compute_cost(col("n_queries") * 100, cost_per_query, digits=0)
    return {
        "total_pro_users": col("n_subscribers"),
        "total_monthly_revenue_usd": revenue_cents / 100,
        "total_ai_cost_usd": cost_cents / 100,
        "ai_cost_as_pct_of_revenue": percent(cost_cents, revenue_cents, 2),
        "roi_pct": percent(revenue_cents - cost_cents, cost_cents, 1),
        "subscribed_ai_adopters": col("n_subscribed_adopters"),
        "subscribed_non_ai_adopters": col("n_subscribers")
        - col("n_subscribed_adopters"),
    }


def business_impact(
    users: DataFrame,
    events: DataFrame,
    monthly_price: float = MONTHLY_PRICE_USD,
    cost_per_query: float = COST_PER_QUERY_USD,
) -> DataFrame:
    """Compare one month of revenue from all users who ever subscribed with total AI cost."""
    return (
        join_event_flags_and_counts(
            users, events, MILESTONES, QUERY_COUNT, keep_unknown=True
        )
        .agg(*alias_columns(usage_aggregates()))
        .select(*alias_columns(roi_metrics(monthly_price, cost_per_query)))
    )


def _monthly_subscription_changes(events: DataFrame, account_key: Column) -> DataFrame:
    """Compute ``n_queries`` and the ``change`` in paying status per account and month with events.

    An account is paying at month end if its latest billing event is a subscription start. Events
    are pre-aggregated by month, so each window partition has at most 120 rows.
    """
    billing_state = struct(
        *EVENT_ORDER, is_event(SUBSCRIPTION_STARTED).cast("int").alias("pays")
    )
    account_window = Window.partitionBy("user_id").orderBy("month_start")
    was_paying = last("pays", ignorenulls=True).over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy(
            account_key.alias("user_id"),
            start_of_month("event_ts").alias("month_start"),
        )
        .agg(
            F.max(when(_is_billing_event(), billing_state))["pays"].alias("pays"),
            count_if(is_event(QUERY_SUBMITTED)).alias("n_queries"),
        )
        .withColumn("change", zeroifnull(col("pays") - zeroifnull(was_paying)))
    )


def _is_billing_event() -> Column:
    return is_event(SUBSCRIPTION_STARTED, SUBSCRIPTION_CANCELLED)


def _financial_metrics(monthly_price: float, cost_per_query: float) -> list[Column]:
    revenue = compute_cost("paying_users", monthly_price)
    cost = compute_cost("n_queries", cost_per_query)
    return alias_columns(
        {"revenue_usd": revenue, "ai_cost_usd": cost, "margin_usd": revenue - cost}
    )


def monthly_economics(
    events: DataFrame,
    monthly_price: float = MONTHLY_PRICE_USD,
    cost_per_query: float = COST_PER_QUERY_USD,
) -> DataFrame:
    """Compute paying users, churn, revenue and AI cost for each month with events."""
    # Non-billing events need no account, so a null key aggregates them into one row per month.
    account_key = when(_is_billing_event(), col("user_id"))
    net_gain = col("gained_users") - col("churned_users")
    return (
        _monthly_subscription_changes(events, account_key)
        .groupBy("month_start")
        .agg(
            count_if(col("change") > 0).alias("gained_users"),
            count_if(col("change") < 0).alias("churned_users"),
            F.sum("n_queries").alias("n_queries"),
        )
        .withColumn("paying_users", F.sum(net_gain).over(Window.orderBy("month_start")))
        .select(
            "month_start",
            "paying_users",
            "gained_users",
            "churned_users",
            *_financial_metrics(monthly_price, cost_per_query),
        )
    )


def cohort_lifetime_value(
    users: DataFrame,
    events: DataFrame,
    horizon: Column,
    monthly_price: float = MONTHLY_PRICE_USD,
    cost_per_query: float = COST_PER_QUERY_USD,
) -> DataFrame:
    """Compute lifetime value by channel and signup month, for each month up to ``horizon``.

    ``value_per_user_usd`` is the cumulative margin divided by the cohort size, which is the
    break-even acquisition cost per signup at that point. Events dated before the signup month are
    attributed to the signup month.
    """
    cohort_keys = ["acquisition_channel", "cohort_start"]
    cohort_users = users.select(
        "user_id",
        "acquisition_channel",
        start_of_month("signup_date").alias("cohort_start"),
    ).filter(col("cohort_start") <= day_of(horizon))

    def months_since_signup(month: Column) -> Column:
        return greatest(months_between(month, "cohort_start").cast("int"), lit(0))

    event_filter = (_is_billing_event() | is_event(QUERY_SUBMITTED)) & (
        col("event_ts") <= horizon
    )
    monthly_changes = (
        _monthly_subscription_changes(events.filter(event_filter), col("user_id"))
        .join(cohort_users, "user_id")
        .withColumn("months_since_signup", months_since_signup(col("month_start")))
    )
    month_offsets = explode(
        sequence(lit(0), months_since_signup(start_of_month(horizon)))
    )
    cohort_sizes = (
        cohort_users.groupBy(*cohort_keys)
        .count()
        .withColumn("months_since_signup", month_offsets)
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("months_since_signup")
    return (
        stack(monthly_changes, cohort_sizes)
        .groupBy(*cohort_keys, "months_since_signup")
        .agg(
            total("count").alias("cohort_size"),
            total("change").alias("change"),
            total("n_queries").alias("n_queries"),
        )
        .withColumn("paying_users", F.sum("change").over(cumulative_window))
        .select("*", *_financial_metrics(monthly_price, cost_per_query))
        .withColumn(
            "value_per_user_usd",
            ratio(F.sum("margin_usd").over(cumulative_window), "cohort_size"),
        )
        .drop("change", "n_queries")
    )


def acquisition_payback(cohort_values: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute cost per signup, value per signup and payback month by channel and signup month.

    ``cohort_values`` is the output of :func:`cohort_lifetime_value`. Spend rows are deduplicated.
    Unmatched spend (a month without signups, or a missing or misspelt channel) is preserved in a
    row with zero users. ``payback_month`` is the first month since signup in which the cumulative
    margin covers the spend. It is null if the cohort has not broken even or has no spend.
    """
    deduplicated_spend = spend.distinct().select(
        "acquisition_channel",
        start_of_month("spend_month").alias("cohort_start"),
        "amount_cents",
    )
    monthly_value = struct("months_since_signup", "value_per_user_usd")
    cost, cohort_size, margin = map(col, ("spend_usd", "cohort_size", "margin_usd"))
    break_even_months = F.filter(
        "months", lambda month: month["value_per_user_usd"] >= ratio(cost, cohort_size)
    )
    return (
        stack(cohort_values, deduplicated_spend)
        .groupBy("acquisition_channel", "cohort_start")
        .agg(
            zeroifnull(F.max("cohort_size")).alias("cohort_size"),
            (total("amount_cents") / 100).alias("spend_usd"),
            total("margin_usd").alias("margin_usd"),
            collect_list(when(cohort_size.isNotNull(), monthly_value)).alias("months"),
        )
        .withColumns(
            {
                "cost_per_signup_usd": ratio(cost, cohort_size),
                "value_per_signup_usd": ratio(margin, cohort_size),
                "value_to_cost": when(cost > 0, ratio(margin, cost)),
                "payback_month": when(
                    cost > 0, array_min(break_even_months)["months_since_signup"]
                ),
            }
        )
        .drop("months")
    )


def top_ai_spenders(
    users: DataFrame,
    events: DataFrame,
    top_n: int = 10,
    cost_per_query: float = COST_PER_QUERY_USD,
) -> DataFrame:
    """Return each month's top accounts by AI query count, with their plan and share of cost.

    Spark applies the rank limit within each task before shuffling by month.
    """
    queries = events.filter(is_event(QUERY_SUBMITTED)).select(
        start_of_month("event_ts").alias("month_start"), "user_id"
    )
    monthly_usage = queries.groupBy("month_start", "user_id").agg(
        count_rows().alias("ai_queries")
    )
    monthly_totals = monthly_usage.groupBy("month_start").agg(
        F.sum("ai_queries").alias("all_queries")
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("ai_queries"), "user_id"
    )
    return (
        monthly_usage.withColumn("spend_rank", row_number().over(rank_window))
        .filter(col("spend_rank") <= top_n)
        .join(monthly_totals, "month_start")
        .join(users.select("user_id", "plan"), "user_id", "left")
        .select(
            "month_start",
            "spend_rank",
            "user_id",
            "plan",
            "ai_queries",
            compute_cost("ai_queries", cost_per_query).alias("ai_cost_usd"),
            percent("ai_queries", "all_queries").alias("share_pct"),
        )
    )


def subscription_survival(events: DataFrame, horizon: Column) -> DataFrame:
    """Compute Kaplan-Meier survival curves for first subscriptions, split by prior AI adoption.

    ``horizon`` is the end of the observation period. Subscriptions not cancelled by then are
    right-censored at that time.
    """
    event_ts = col("event_ts")
    event_filter = is_event(
        SUBSCRIPTION_STARTED, SUBSCRIPTION_CANCELLED, ASSISTANT_OPENED
    )
    observed_events = materialize(
        events.filter(event_filter & (event_ts <= horizon)).select(
            "user_id", "event_name", *EVENT_ORDER
        )
    )
    starts = (
        observed_events.groupBy("user_id")
        .agg(
            F.min(when(is_event(SUBSCRIPTION_STARTED), event_ts)).alias("started_at"),
            F.min(when(is_event(ASSISTANT_OPENED), event_ts)).alias("adopted_at"),
        )
        .filter(col("started_at").isNotNull())
    )
    cancellations = observed_events.filter(is_event(SUBSCRIPTION_CANCELLED))
    end_events = {"cancelled_at": SUBSCRIPTION_CANCELLED}
    subscriptions = with_next_event_times(
        starts, cancellations, "started_at", end_events
    )

    duration_days = datediff(
        day_of(coalesce("cancelled_at", horizon)), day_of("started_at")
    )
    adopter_window = Window.partitionBy("ai_adopter")
    n_removed = col("cancelled") + col("censored")
    conditional_survival = 1 - col("cancelled") / col("at_risk")
    return (
        subscriptions.groupBy(
            is_true(col("adopted_at") <= col("started_at")).alias("ai_adopter"),
            duration_days.alias("days"),
        )
        .agg(
            count("cancelled_at").alias("cancelled"),
            count_if(col("cancelled_at").isNull()).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(n_removed).over(adopter_window.orderBy(desc("days")))
        )
        .withColumn(
            "survival",
            product(conditional_survival).over(adopter_window.orderBy("days")),
        )
        .select("ai_adopter", "days", "at_risk", "cancelled", "censored", "survival")
    )
