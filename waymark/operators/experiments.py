"""A/B test analysis for a binary outcome, overall and per segment.

``features`` is any DataFrame with one row per user, an ``experiment_group`` and a boolean outcome.
It is aggregated to four counts per segment, and the statistics are expressions on those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    bool_and,
    col,
    count,
    count_if,
    explode,
    format_string,
    inline,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from waymark.definitions import (
    ASSISTANT_OPENED,
    CONTROL,
    MIN_ARM_SIZE,
    PROJECT_CREATED,
    SIGNIFICANCE_LEVEL,
    SUBSCRIPTION_STARTED,
    TRAIT_SEGMENTS,
    TREATMENT,
    Z_95,
)
from waymark.functions.columns import alias_columns, count_rows, is_true
from waymark.functions.ratios import percent, ratio
from waymark.functions.statistics import required_sample_size_per_arm, two_sided_p_value
from waymark.operators.features import (
    active_dates,
    active_on_day,
    join_event_aggregates,
    event_flag_aggregates,
)
from waymark.operators.grouping import (
    SEGMENT_KEYS,
    is_overall,
    create_single_row_df,
    aggregate_by_segment,
    stack,
)

ARM_SIZES = ("n_control", "n_treatment")
AB_TEST_COLUMNS = (
    "control_rate_pct",
    "treatment_rate_pct",
    "absolute_lift_pp",
    "relative_lift_pct",
    "ci_low_pp",
    "ci_high_pp",
    "z_stat",
    "p_value",
    "cohens_h",
)
SECONDARY_EVENTS = (PROJECT_CREATED, ASSISTANT_OPENED, SUBSCRIPTION_STARTED)
# Positive lifts with a range below this threshold are classified as a consistent effect.
HETEROGENEITY_THRESHOLD_PP = 10


def in_arm(arm: str) -> Column:
    """Return whether the user was assigned to the given arm."""
    return col("experiment_group") == arm


def arm_sizes() -> dict[str, Column]:
    """Return aggregate expressions that count the users in each arm."""
    return {
        "n_control": count_if(in_arm(CONTROL)),
        "n_treatment": count_if(in_arm(TREATMENT)),
    }


def arm_counts(outcome_col: str = "activated") -> dict[str, Column]:
    """Return aggregate expressions that count users (``n_``) and successes (``k_``) per arm."""
    return {
        **arm_sizes(),
        "k_control": count_if(in_arm(CONTROL) & col(outcome_col)),
        "k_treatment": count_if(in_arm(TREATMENT) & col(outcome_col)),
    }


def too_small(min_arm_size: int = MIN_ARM_SIZE) -> Column:
    """Return whether either arm has too few users for the normal approximation."""
    return least(*ARM_SIZES) < min_arm_size


def is_significant(p_value_col: str = "p_value") -> Column:
    """Return whether the p-value is non-null and below the significance level."""
    return is_true(col(p_value_col) < SIGNIFICANCE_LEVEL)


def with_two_proportion_test(counts: DataFrame) -> DataFrame:
    """Add :data:`AB_TEST_COLUMNS` to rows of :func:`arm_counts`; undefined statistics are null.

    The z statistic uses pooled variance; the 95% confidence interval uses unpooled variance.
    """
    n1, n2, k1, k2 = (
        col(name).cast("double") for name in (*ARM_SIZES, "k_control", "k_treatment")
    )
    lift_numerator = k2 * n1 - k1 * n2
    proportion_exprs = {
        "p_control": ratio(k1, n1),
        "p_treatment": ratio(k2, n2),
        "p_pooled": ratio(k1 + k2, n1 + n2),
        "exact_lift": percent(lift_numerator, n1 * n2),
    }
    p1, p2, pooled, lift = map(col, proportion_exprs)

    def std_error_pp(p_control: Column, p_treatment: Column) -> Column:
        return 100 * sqrt(
            ratio(p_control * (1 - p_control), n1)
            + ratio(p_treatment * (1 - p_treatment), n2)
        )

    test_exprs = {
        "margin": Z_95 * std_error_pp(p1, p2),
        "exact_z": ratio(lift, std_error_pp(pooled, pooled)),
    }
    margin, z = map(col, test_exprs)
    statistics = {
        "control_rate_pct": percent(k1, n1, 2),
        "treatment_rate_pct": percent(k2, n2, 2),
        "absolute_lift_pp": F.round(lift, 2),
        "relative_lift_pct": percent(lift_numerator, k1 * n2, 2),
        "ci_low_pp": F.round(lift - margin, 2),
        "ci_high_pp": F.round(lift + margin, 2),
        "z_stat": F.round(z, 3),
        "p_value": two_sided_p_value(z),
        "cohens_h": F.round(2 * (asin(sqrt(p2)) - asin(sqrt(p1))), 3),
    }
    results = (
        counts.withColumns(proportion_exprs)
        .withColumns(test_exprs)
        .withColumns(statistics)
    )
    return results.drop(*proportion_exprs, *test_exprs)


def ab_test(features: DataFrame, outcome_col: str = "activated") -> DataFrame:
    """Return one row with per-arm rates, lift, confidence interval, p-value and effect size."""
    counts = features.agg(*alias_columns(arm_counts(outcome_col)))
    return with_two_proportion_test(counts).select(*ARM_SIZES, *AB_TEST_COLUMNS)


def ab_by_segment(
    features: DataFrame,
    segment_by: Sequence[str] = TRAIT_SEGMENTS,
    outcome_col: str = "activated",
    min_arm_size: int = MIN_ARM_SIZE,
) -> DataFrame:
    """Compute :func:`ab_test` per segment. Small segments are flagged and get null statistics."""
    counts = aggregate_by_segment(features, segment_by, arm_counts(outcome_col))
    is_too_small = too_small(min_arm_size)
    return with_two_proportion_test(counts).select(
        *SEGMENT_KEYS,
        is_too_small.alias("too_small"),
        *ARM_SIZES,
        *[when(~is_too_small, col(name)).alias(name) for name in AB_TEST_COLUMNS],
    )


def ab_secondary_metrics(
    users: DataFrame, events: DataFrame, retention_day: int = 7
) -> DataFrame:
    """Compute :func:`ab_test` for each secondary metric, over all users in each arm."""
    aggregates = {
        **event_flag_aggregates({name: name for name in SECONDARY_EVENTS}),
        "active_dates": active_dates(),
    }
    retention_col = f"retained_day_{retention_day}"
    metric_structs = [
        struct(lit(metric).alias("metric"), *alias_columns(arm_counts(metric)))
        for metric in (*SECONDARY_EVENTS, retention_col)
    ]
    counts = (
        join_event_aggregates(users, events, aggregates)
        .withColumn(retention_col, active_on_day(retention_day))
        .agg(array(*metric_structs).alias("metrics"))
        .select(inline("metrics"))
    )
    return with_two_proportion_test(counts).select(
        "metric", *ARM_SIZES, *AB_TEST_COLUMNS
    )


def with_interpretation(results: DataFrame) -> DataFrame:
    """Add a conclusion and an interpretation with caveats, based on :data:`AB_TEST_COLUMNS`."""
    significant = is_significant()
    ci_excludes_zero = is_true((col("ci_low_pp") > 0) | (col("ci_high_pp") < 0))
    conclusive = significant & ci_excludes_zero

    def format_stat(name: str, pattern: str) -> Column:
        return when(col(name).isNull(), "undefined").otherwise(
            format_string(pattern, name)
        )

    interpretation = format_string(
        "Treatment minus control is %s pp with p = %s, which is %s. The 95%% interval from %s to "
        "%s pp %s. %s Cohen's h is %s: a detectable effect can still be too small to pay off. "
        "Guardrails and cost were not judged here and must be weighed before a rollout.",
        format_stat("absolute_lift_pp", "%.2f"),
        format_stat("p_value", "%.4g"),
        when(significant, "statistically significant").otherwise(
            "not statistically significant"
        ),
        format_stat("ci_low_pp", "%.2f"),
        format_stat("ci_high_pp", "%.2f"),
        when(ci_excludes_zero, "excludes zero").otherwise("does not exclude zero"),
        when(conclusive, "Both point to a real effect.").otherwise(
            "The result is inconclusive."
        ),
        format_stat("cohens_h", "%.3f"),
    )
    return results.withColumns(
        {
            "significant": significant,
            "ci_excludes_zero": ci_excludes_zero,
            "conclusion": when(conclusive, "effect").otherwise("inconclusive"),
            "interpretation": interpretation,
        }
    )


def ab_interpretation(
    features: DataFrame, segment_by: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Interpret the test result overall and for each segment with a sufficient sample size."""
    counts = aggregate_by_segment(features, segment_by, arm_counts(), overall=True)
    results = with_two_proportion_test(counts.filter(is_overall() | ~too_small()))
    return with_interpretation(results).select(
        *SEGMENT_KEYS,
        "absolute_lift_pp",
        "significant",
        "ci_excludes_zero",
        "conclusion",
        "interpretation",
    )


def assess_heterogeneity(
    segment_results: DataFrame, segment_by: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Classify effect heterogeneity per segment column from :func:`ab_by_segment` output."""
    segment_cols_df = create_single_row_df(segment_results.sparkSession).select(
        explode(lit(list(segment_by))).alias("segment_col")
    )
    lift = col("absolute_lift_pp")
    verdict = (
        when(col("n_tested") == 0, "no_data")
        .when(col("min_lift_pp") <= 0, "opposite_direction")
        .when(col("spread_pp") < HETEROGENEITY_THRESHOLD_PP, "consistent")
        .otherwise("uneven")
    )
    return (
        stack(segment_results, segment_cols_df)
        .groupBy("segment_col")
        .agg(
            count(lift).alias("n_tested"),
            F.min(lift).alias("min_lift_pp"),
            F.max(lift).alias("max_lift_pp"),
            F.round(F.max(lift) - F.min(lift), 2).alias("spread_pp"),
            bool_and(when(lift.isNotNull(), is_significant())).alias("all_significant"),
        )
        .withColumn("verdict", verdict)
    )


def with_heterogeneity_summary(verdicts: DataFrame) -> DataFrame:
    """Add a human-readable ``summary`` to the output of :func:`assess_heterogeneity`."""
    verdict = col("verdict")
    recommendation = (
        when(verdict == "consistent", "a consistent effect, so one rollout suits all")
        .when(verdict == "uneven", "an uneven effect, so start where it is strongest")
        .otherwise(
            "a segment stands still or moves in the opposite direction, so find out why"
        )
    )
    caveat = when(col("all_significant"), "").otherwise(
        " Some segments are not significant alone; they may just be too small to tell."
    )
    no_data_summary = format_string(
        "Every %s segment is too small to test.", "segment_col"
    )
    format_args = ("segment_col", "min_lift_pp", "max_lift_pp", recommendation, caveat)
    lift_summary = format_string(
        "By %s, lifts run from %.2f to %.2f pp: %s.%s", *format_args
    )
    summary = when(verdict == "no_data", no_data_summary).otherwise(lift_summary)
    return verdicts.withColumn("summary", summary)


def correct_for_multiple_tests(segment_results: DataFrame) -> DataFrame:
    """Apply Holm and Benjamini-Hochberg corrections to the tested rows of :func:`ab_by_segment`.

    The unpartitioned windows span the family of tests, with only one row per tested segment.
    """
    p_value = col("p_value")
    rank = col("rank")
    n_tests = col("n_tests")
    p_holm = F.max((n_tests - rank + 1) * p_value).over(Window.orderBy(rank))
    p_bh = F.min(n_tests / rank * p_value).over(Window.orderBy(rank.desc()))
    return (
        segment_results.filter(p_value.isNotNull())
        .select(*SEGMENT_KEYS, "absolute_lift_pp", p_value)
        .withColumn("rank", row_number().over(Window.orderBy(p_value)))
        .withColumn("n_tests", count_rows().over(Window.partitionBy()))
        .withColumns({"p_holm": least(p_holm, lit(1.0)), "p_bh": p_bh})
        .withColumn("significant_holm", is_significant("p_holm"))
        .withColumn("significant_bh", is_significant("p_bh"))
        .drop("rank", "n_tests")
    )


def power_by_segment(
    features: DataFrame,
    segment_by: Sequence[str] = TRAIT_SEGMENTS,
    min_effect: float = 0.05,
    alpha: float = SIGNIFICANCE_LEVEL,
    power: float = 0.8,
) -> DataFrame:
    """Compute the per-arm sample size to detect ``min_effect`` over each segment's control rate."""
    required_size = required_sample_size_per_arm(
        col("baseline_rate"), min_effect, alpha, power
    )
    return (
        aggregate_by_segment(features, segment_by, arm_counts())
        .filter(col("n_control") > 0)
        .select(
            *SEGMENT_KEYS,
            *ARM_SIZES,
            ratio("k_control", "n_control").alias("baseline_rate"),
        )
        .withColumn("required_per_arm", required_size)
        .withColumn("enough_users", least(*ARM_SIZES) >= col("required_per_arm"))
    )
