"""Experiment diagnostics: validity checks, guardrails, sequential testing and incremental ROI."""

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    posexplode,
    sqrt,
    struct,
    var_samp,
    when,
)

from waymark.definitions import (
    ARMS,
    CONTROL,
    COST_PER_QUERY_USD,
    MIN_ARM_SIZE,
    MONTHLY_PRICE_USD,
    ONBOARDING_COMPLETED,
    QUERY_SUBMITTED,
    RESPONSE_RECEIVED,
    TRAIT_SEGMENTS,
    TREATMENT,
    Z_95,
)
from waymark.functions.columns import (
    alias_columns,
    count_rows,
    is_event,
    is_true,
    total,
)
from waymark.functions.ratios import percent, ratio
from waymark.functions.statistics import flush_to_zero, two_sided_p_value
from waymark.functions.times import day_of, month_label
from waymark.operators.assistant import with_telemetry
from waymark.operators.experiments import (
    ARM_SIZES,
    arm_counts,
    arm_sizes,
    in_arm,
    is_significant,
)
from waymark.operators.features import join_event_aggregates
from waymark.operators.grouping import (
    SEGMENT_KEYS,
    create_single_row_df,
    require_columns,
    aggregate_by_segment,
    stack,
)
from waymark.sources.scratch import materialize

# Many segments are tested at once, so the sample ratio mismatch threshold is stricter than 5%.
SAMPLE_RATIO_ALPHA = 0.001


def value_for_arm(arm: str, value_col: str) -> Column:
    """Return an aggregate that selects ``value_col`` for ``arm``. Expects one row per arm."""
    return F.max(when(in_arm(arm), col(value_col)))


def sample_ratio_check(
    users: DataFrame, segment_by: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Test for sample ratio mismatch (50/50 expected) overall, by segment and by signup month."""
    users_with_month = users.withColumn("signup_month", month_label("signup_date"))
    counts = {**arm_sizes(), "n_users": count("user_id")}
    n_control, n_treatment = map(col, ARM_SIZES)
    return (
        aggregate_by_segment(
            users_with_month, [*segment_by, "signup_month"], counts, overall=True
        )
        .withColumn("n_other", col("n_users") - n_control - n_treatment)
        .withColumn(
            "z_stat", ratio(n_treatment - n_control, sqrt(n_control + n_treatment))
        )
        .withColumn("p_value", two_sided_p_value("z_stat"))
        .withColumn("mismatch", is_true(col("p_value") < SAMPLE_RATIO_ALPHA))
        .drop("n_users")
    )


def ab_stratified_lift(
    features: DataFrame, strata: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Compute the unadjusted and stratified activation lift.

    Averaging per-stratum lifts with Mantel-Haenszel weights corrects for chance covariate
    imbalance. The confidence interval uses Sato's variance estimator (1989), which is valid both
    for many sparse strata and for a few large ones. Users in a stratum that lacks an arm have no
    comparison group and are reported as ``n_unmatched``.
    """
    require_columns(features, strata)
    counts = arm_counts()
    n1, n2, k1, k2 = map(col, counts)
    p1 = ratio(k1, n1)
    p2 = ratio(k2, n2)
    treated_share = ratio(n2, n1 + n2)
    stratum_size = when(least(n1, n2) > 0, n1 + n2)
    weight = stratum_size * treated_share * (1 - treated_share)
    difference = ratio(F.sum(weight * (p2 - p1)), F.sum(weight))
    sato_p = F.sum(
        weight * (treated_share * p1 - (1 - treated_share) * p2 + 0.5 - treated_share)
    )
    sato_q = F.sum(weight * (p2 * (1 - p1) + p1 * (1 - p2)) / 2)
    lift = 100 * difference
    margin_of_error = Z_95 * percent(
        sqrt(F.abs(difference * sato_p + sato_q)), F.sum(weight)
    )
    unadjusted_lift = percent(F.sum(k2), F.sum(n2)) - percent(F.sum(k1), F.sum(n1))
    per_stratum = features.groupBy(*strata).agg(*alias_columns(counts))
    return per_stratum.agg(
        count(stratum_size).alias("n_strata"),
        total(stratum_size).alias("n_users"),
        (total(n1 + n2) - total(stratum_size)).alias("n_unmatched"),
        unadjusted_lift.alias("plain_lift_pp"),
        lift.alias("stratified_lift_pp"),
        (lift - margin_of_error).alias("ci_low_pp"),
        (lift + margin_of_error).alias("ci_high_pp"),
    )


def ab_guardrails(
    users: DataFrame, events: DataFrame, cost_per_query: float = COST_PER_QUERY_USD
) -> DataFrame:
    """Test whether the treatment increases AI cost per user, error rate or mean latency.

    Each metric is a ratio ``sum(y) / sum(x)`` over users. The randomisation unit is the user, not
    the response, so variance is estimated from the per-user residuals ``y - ratio * x`` (the delta
    method).
    """
    user_aggregates = {
        "queries": count_if(is_event(QUERY_SUBMITTED)),
        "errors": count_if("failed"),
        "with_status": count("failed"),
        "waited_ms": total("latency_ms"),
        "timed": count("latency_ms"),
    }
    # Per metric: numerator y, denominator x and scale factor. Integer y and x keep the sums exact.
    metrics = {
        "cost_per_user": ("queries", lit(1), cost_per_query),
        "error_rate": ("errors", "with_status", 1.0),
        "latency_ms": ("waited_ms", "timed", 1.0),
    }
    metric_schema = "struct<metric string, y bigint, x bigint, unit double>"
    metric_structs = [
        struct(lit(name), y, x, lit(scale)).cast(metric_schema)
        for name, (y, x, scale) in metrics.items()
    ]
    usage_events = with_telemetry(
        events.where(is_event(QUERY_SUBMITTED, RESPONSE_RECEIVED))
    )
    group_keys = ["metric", "unit", "experiment_group"]
    histogram = materialize(
        join_event_aggregates(
            users.where(col("experiment_group").isin(*ARMS)),
            usage_events,
            user_aggregates,
        )
        .select("experiment_group", inline(array(*metric_structs)))
        .groupBy(*group_keys, "y", "x")
        .count()
    )
    y, x, weight, n = map(col, ("y", "x", "count", "n"))
    point_estimates = histogram.groupBy(*group_keys).agg(
        ratio(F.sum(weight * y), F.sum(weight * x)).alias("value"),
        ratio(F.sum(weight * x), F.sum(weight)).alias("mean_x"),
        F.sum(weight).alias("n"),
    )
    sum_squared_residuals = F.sum(weight * F.pow(y - col("value") * x, 2))
    per_arm = (
        histogram.join(point_estimates, group_keys)
        .groupBy(*point_estimates.columns)
        .agg(
            ratio(sum_squared_residuals, F.pow("mean_x", 2) * n * (n - 1)).alias(
                "variance"
            )
        )
        .withColumn("value", col("value") * col("unit"))
        .withColumn("variance", col("variance") * F.pow("unit", 2))
    )
    metric_names = create_single_row_df(users.sparkSession).select(
        explode(lit(list(metrics))).alias("metric")
    )
    return (
        stack(per_arm, metric_names)
        .groupBy("metric")
        .agg(
            value_for_arm(CONTROL, "value").alias("control_value"),
            value_for_arm(TREATMENT, "value").alias("treatment_value"),
            (value_for_arm(TREATMENT, "value") - value_for_arm(CONTROL, "value")).alias(
                "difference"
            ),
            sqrt(
                value_for_arm(CONTROL, "variance")
                + value_for_arm(TREATMENT, "variance")
            ).alias("std_error"),
        )
        .withColumn("worsened", is_true(col("difference") > Z_95 * col("std_error")))
    )


def ab_sequential(
    users: DataFrame, events: DataFrame, prior_variance: float = 0.0025
) -> DataFrame:
    """Compute cumulative results per signup date, with an always-valid p-value for daily peeking.

    Uses the mixture sequential probability ratio test (Johari et al., 2017), with a normal prior
    of variance ``prior_variance`` on the lift. The unpartitioned windows process only one row per
    date.
    """
    completions = events.where(is_event(ONBOARDING_COMPLETED))
    activated_on = col("activated_on")
    effective_activation_date = when(
        activated_on.isNotNull(), greatest(activated_on, "signup_date")
    )
    is_signup = col("milestone") == 0
    counts = {
        **{f"n_{arm}": count_if(in_arm(arm) & is_signup) for arm in ARMS},
        **{f"activated_{arm}": count_if(in_arm(arm) & ~is_signup) for arm in ARMS},
    }
    cumulative_window = Window.orderBy("look_date")
    cumulative_counts = (
        join_event_aggregates(
            users, completions, {"activated_on": F.min(day_of("event_ts"))}
        )
        .select(
            "experiment_group",
            posexplode(array("signup_date", effective_activation_date)).alias(
                "milestone", "look_date"
            ),
        )
        .where(col("look_date").isNotNull())
        .groupBy("look_date")
        .agg(*alias_columns(counts), bool_or(is_signup).alias("is_look"))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in counts})
        .where("is_look")
    )
    p1, p2 = (ratio(f"activated_{arm}", f"n_{arm}") for arm in ARMS)
    variance = col("variance")
    mixture_variance = variance + prior_variance
    exponent = ratio(
        -prior_variance * F.pow(p2 - p1, 2), 2 * variance * mixture_variance
    )
    interim_p_value = least(
        sqrt(ratio(mixture_variance, variance)) * exp(exponent), lit(1.0)
    )
    return (
        cumulative_counts.withColumn(
            "variance",
            ratio(p1 * (1 - p1), "n_control") + ratio(p2 * (1 - p2), "n_treatment"),
        )
        .withColumn(
            "always_valid_p",
            F.min(flush_to_zero(interim_p_value)).over(cumulative_window),
        )
        .withColumn("can_stop", is_significant("always_valid_p"))
        .drop("is_look", "variance")
    )


def ab_incremental_roi(
    features: DataFrame,
    monthly_price: float = MONTHLY_PRICE_USD,
    cost_per_query: float = COST_PER_QUERY_USD,
) -> DataFrame:
    """Estimate the treatment's incremental revenue and AI cost per user, and the resulting ROI."""
    user_revenue = when(col("subscribed"), monthly_price).otherwise(0.0)
    net_revenue = user_revenue - col("ai_query_count") * cost_per_query
    per_arm = features.groupBy("experiment_group").agg(
        count_rows().alias("n"),
        ratio(count_if("subscribed"), count_rows()).alias("subscriptions"),
        ratio(F.sum("ai_query_count"), count_rows()).alias("queries"),
        (var_samp(net_revenue) / count_rows()).alias("variance"),
    )

    def lift(value_col: str) -> Column:
        return value_for_arm(TREATMENT, value_col) - value_for_arm(CONTROL, value_col)

    revenue_lift = lift("subscriptions") * monthly_price
    cost_lift = lift("queries") * cost_per_query
    margin_of_error = Z_95 * sqrt(
        value_for_arm(CONTROL, "variance") + value_for_arm(TREATMENT, "variance")
    )
    return per_arm.agg(
        *[coalesce(value_for_arm(arm, "n"), lit(0)).alias(f"n_{arm}") for arm in ARMS],
        revenue_lift.alias("revenue_lift_usd"),
        cost_lift.alias("cost_lift_usd"),
        (revenue_lift - cost_lift).alias("net_lift_usd"),
        (revenue_lift - cost_lift - margin_of_error).alias("net_ci_low_usd"),
        (revenue_lift - cost_lift + margin_of_error).alias("net_ci_high_usd"),
        when(cost_lift > 0, percent(revenue_lift - cost_lift, cost_lift)).alias(
            "incremental_roi_pct"
        ),
    )


def ab_bootstrap_interval(
    features: DataFrame,
    segment_by: Sequence[str] = ("device",),
    resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Compute a 95% percentile bootstrap interval for relative lift, overall and per segment.

    The lift depends only on the user counts per arm and outcome. Resampling a segment's users
    with replacement is therefore equivalent to a multinomial draw on those counts, which avoids
    replicating user rows. An interval requires at least 30 successes and 30 failures in each arm.
    """
    n1, n2, k1, k2 = map(col, (*ARM_SIZES, "k_control", "k_treatment"))
    outcome_counts = [k1, n1 - k1, k2, n2 - k2]
    cells = array(*outcome_counts, col("n_users") - n1 - n2)
    counts = aggregate_by_segment(
        features,
        segment_by,
        {**arm_counts(), "n_users": count("user_id")},
        overall=True,
    )

    def compute_interval(
        segment: str, cell_counts: np.ndarray | None
    ) -> np.ndarray | None:
        if cell_counts is None:
            return None
        rng = np.random.default_rng([seed, zlib.crc32(segment.encode())])
        samples = rng.multinomial(
            cell_counts.sum(), cell_counts / cell_counts.sum(), resamples
        )
        rates = samples[:, [0, 2]] / (samples[:, [0, 2]] + samples[:, [1, 3]])
        return np.percentile(100 * (rates[:, 1] / rates[:, 0] - 1), [2.5, 97.5])

    @pandas_udf("array<double>")
    def compute_intervals_udf(segments: pd.Series, cell_counts: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(compute_interval, segments, cell_counts)), dtype=object
        )

    has_sufficient_sample = least(*outcome_counts) >= MIN_ARM_SIZE
    bounds = compute_intervals_udf(
        concat_ws("=", *SEGMENT_KEYS), when(has_sufficient_sample, cells)
    )
    return counts.withColumn("bounds", bounds).select(
        *SEGMENT_KEYS,
        *ARM_SIZES,
        (100 * (ratio(ratio(k2, n2), ratio(k1, n1)) - 1)).alias("relative_lift_pct"),
        col("bounds")[0].alias("ci_low_pct"),
        col("bounds")[1].alias("ci_high_pct"),
    )
