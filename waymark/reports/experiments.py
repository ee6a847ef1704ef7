"""Reports on the onboarding experiment, whose primary outcome is activation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waymark.definitions import SIGNIFICANCE_LEVEL, TRAIT_SEGMENTS
from waymark.operators import experiment_diagnostics, experiments
from waymark.reports import sql_fragments as sql
from waymark.reports.inputs import DataDir, Inputs


def arm_counts_sql(success_condition: str) -> str:
    """Build a SQL select list with the sample size and success count of each arm."""
    return f"""
    count(*) FILTER (experiment_group = 'control') AS n_control,
    count(*) FILTER (experiment_group = 'treatment') AS n_treatment,
    count(*) FILTER (experiment_group = 'control' AND {success_condition}) AS k1,
    count(*) FILTER (experiment_group = 'treatment' AND {success_condition}) AS k2"""


TESTED_SQL = f"""
shares AS (
    SELECT *, k1 / nullif(n_control, 0) AS p1, k2 / nullif(n_treatment, 0) AS p2,
        (k1 + k2) / nullif(n_control + n_treatment, 0) AS p,
        1.96 * sqrt(p1 * (1 - p1) / n_control + p2 * (1 - p2) / n_treatment) AS margin,
        (p2 - p1) / nullif(sqrt(p * (1 - p) * (1 / n_control + 1 / n_treatment)), 0) AS z
    FROM counts
),
tested AS (
    SELECT * EXCLUDE (p1, p2, p, margin, z),
        {sql.rounded("100 * p1", 2)} AS control_rate_pct,
        {sql.rounded("100 * p2", 2)} AS treatment_rate_pct,
        {sql.rounded("100 * (p2 - p1)", 2)} AS absolute_lift_pp,
        {sql.percent("p2 - p1", "p1", 2)} AS relative_lift_pct,
        {sql.rounded("100 * (p2 - p1 - margin)", 2)} AS ci_low_pp,
        {sql.rounded("100 * (p2 - p1 + margin)", 2)} AS ci_high_pp,
        {sql.rounded("z", 3)} AS z_stat, {sql.two_sided_p("z")} AS p_value,
        {sql.rounded("2 * asin(sqrt(p2)) - 2 * asin(sqrt(p1))", 3)} AS cohens_h
    FROM shares
)"""

_SEGMENT_COUNTS_SQL = f"""
{sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE}, {sql.segment_members_cte(TRAIT_SEGMENTS)},
segment_counts AS (
    SELECT segment_col, segment_value, {arm_counts_sql("activated")}
    FROM members JOIN features USING (user_id) GROUP BY ALL
)"""


def _load_activation_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return Inputs(spark, data_dir).features("activated")


def ab_test(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute activation per arm, with lift, confidence interval, significance and effect size."""
    return experiments.ab_test(_load_activation_features(spark, data_dir))


AB_TEST_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE},
counts AS (SELECT {arm_counts_sql("activated")} FROM features), {TESTED_SQL}
SELECT * EXCLUDE (k1, k2) FROM tested
"""


def ab_by_segment(
    spark: SparkSession, data_dir: DataDir, segment_by: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Run the A/B test per segment, flagging insufficient samples instead of testing them."""
    return experiments.ab_by_segment(
        _load_activation_features(spark, data_dir), segment_by
    )


AB_BY_SEGMENT_SQL = f"""
WITH {_SEGMENT_COUNTS_SQL},
counts AS (
    SELECT segment_col, segment_value, least(n_control, n_treatment) < 30 AS too_small,
        n_control, n_treatment, if(too_small, NULL, k1) AS k1, if(too_small, NULL, k2) AS k2
    FROM segment_counts
), {TESTED_SQL}
SELECT * EXCLUDE (k1, k2) FROM tested
"""


def ab_interpretation(
    spark: SparkSession, data_dir: DataDir, segment_by: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Interpret the A/B test results with caveats, overall and per segment."""
    return experiments.ab_interpretation(
        _load_activation_features(spark, data_dir), segment_by
    )


# Reference query for ab_interpretation, excluding its free-text output.
AB_CONCLUSIONS_SQL = f"""
SELECT segment_col, segment_value, absolute_lift_pp,
    coalesce(p_value < 0.05, false) AS significant,
    coalesce(ci_low_pp > 0 OR ci_high_pp < 0, false) AS ci_excludes_zero,
    if(significant AND ci_excludes_zero, 'effect', 'inconclusive') AS conclusion
FROM (
    SELECT 'all' AS segment_col, 'all' AS segment_value, * FROM ({AB_TEST_SQL})
    UNION ALL SELECT * EXCLUDE (too_small) FROM ({AB_BY_SEGMENT_SQL}) WHERE NOT too_small
)
"""


def heterogeneity(
    spark: SparkSession,
    data_dir: DataDir,
    segment_by: Sequence[str] = TRAIT_SEGMENTS,
    with_summary: bool = False,
) -> DataFrame:
    """Classify the treatment effect as consistent, uneven or reversed for each segment column."""
    verdicts = experiments.assess_heterogeneity(
        ab_by_segment(spark, data_dir, segment_by), segment_by
    )
    return (
        experiments.with_heterogeneity_summary(verdicts) if with_summary else verdicts
    )


HETEROGENEITY_SQL = f"""
SELECT segment_col, count(absolute_lift_pp) AS n_tested, min(absolute_lift_pp) AS min_lift_pp,
    max(absolute_lift_pp) AS max_lift_pp,
    {sql.rounded("max_lift_pp - min_lift_pp", 2)} AS spread_pp,
    count(*) FILTER (p_value < 0.05) = nullif(n_tested, 0) AS all_significant,
    CASE WHEN n_tested = 0 THEN 'no_data' WHEN min_lift_pp <= 0 THEN 'opposite_direction'
        WHEN spread_pp < 10 THEN 'consistent' ELSE 'uneven' END AS verdict
FROM (VALUES ('device'), ('acquisition_channel'), ('country')) wanted(segment_col)
LEFT JOIN ({AB_BY_SEGMENT_SQL}) USING (segment_col) GROUP BY segment_col
"""


def ab_segments_corrected(
    spark: SparkSession, data_dir: DataDir, segment_by: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Return the per-segment results, corrected for multiple testing."""
    return experiments.correct_for_multiple_tests(
        ab_by_segment(spark, data_dir, segment_by)
    )


AB_SEGMENTS_CORRECTED_SQL = f"""
WITH family AS (
    SELECT segment_col, segment_value, absolute_lift_pp, p_value,
        row_number() OVER (ORDER BY p_value) AS i, count(*) OVER () AS m
    FROM ({AB_BY_SEGMENT_SQL}) WHERE p_value IS NOT NULL
),
adjusted AS (
    SELECT * EXCLUDE (i, m),
        (SELECT least(1, max((j.m - j.i + 1) * j.p_value)) FROM family j WHERE j.i <= f.i)
            AS p_holm,
        (SELECT min(j.m / j.i * j.p_value) FROM family j WHERE j.i >= f.i) AS p_bh
    FROM family f
)
SELECT *, p_holm < 0.05 AS significant_holm, p_bh < 0.05 AS significant_bh FROM adjusted
"""


def power_by_segment(
    spark: SparkSession,
    data_dir: DataDir,
    segment_by: Sequence[str] = TRAIT_SEGMENTS,
    effect: float = 0.05,
    alpha: float = SIGNIFICANCE_LEVEL,
    power: float = 0.8,
) -> DataFrame:
    """Compute each segment's required sample size per arm for the next experiment."""
    features = _load_activation_features(spark, data_dir)
    return experiments.power_by_segment(features, segment_by, effect, alpha, power)


POWER_BY_SEGMENT_SQL = f"""
WITH {_SEGMENT_COUNTS_SQL},
rates AS (
    SELECT *, k1 / n_control AS p, CASE WHEN p <= 0.95 THEN p + 0.05 END AS q, (p + q) / 2 AS m
    FROM segment_counts WHERE n_control > 0
)
SELECT segment_col, segment_value, n_control, n_treatment, p AS baseline_rate,
    ceil(pow(1.959963984540054 * sqrt(2 * m * (1 - m))
        + 0.8416212335729143 * sqrt(p * (1 - p) + q * (1 - q)), 2) / 0.0025)::BIGINT
        AS required_per_arm,
    least(n_control, n_treatment) >= required_per_arm AS enough_users
FROM rates
"""


def ab_secondary_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run the A/B test on project creation, AI adoption, day-7 retention and subscription."""
    inputs = Inputs(spark, data_dir)
    return experiments.ab_secondary_metrics(inputs.users, inputs.events)


AB_SECONDARY_METRICS_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE}, {sql.ACTIVE_DAYS_CTE},
outcomes AS (
    SELECT *, user_id IN (SELECT user_id FROM active_days WHERE day = 7) AS retained FROM features
),
counts AS (
    SELECT 'project_created' AS metric, {arm_counts_sql("n_projects > 0")} FROM outcomes
    UNION ALL SELECT 'ai_assistant_opened', {arm_counts_sql("ai_adopter")} FROM outcomes
    UNION ALL SELECT 'subscription_started', {arm_counts_sql("subscribed")} FROM outcomes
    UNION ALL SELECT 'retained_day_7', {arm_counts_sql("retained")} FROM outcomes
), {TESTED_SQL}
SELECT * EXCLUDE (k1, k2) FROM tested
"""


def sample_ratio_check(
    spark: SparkSession, data_dir: DataDir, segment_by: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Check for sample ratio mismatch against 50/50: overall, per segment and per signup month."""
    return experiment_diagnostics.sample_ratio_check(
        Inputs(spark, data_dir).users, segment_by
    )


SAMPLE_RATIO_CHECK_SQL = f"""
WITH {sql.segment_members_cte(TRAIT_SEGMENTS)},
counts AS (
    SELECT segment_col, segment_value,
        count(*) FILTER (experiment_group = 'control') AS n_control,
        count(*) FILTER (experiment_group = 'treatment') AS n_treatment,
        count(user_id) - n_control - n_treatment AS n_other,
        {sql.ratio("n_treatment - n_control", "sqrt(n_treatment + n_control)")} AS z_stat
    FROM (
        SELECT * FROM members
        UNION ALL SELECT user_id, 'signup_month', strftime(signup_date, '%Y-%m') FROM app_users
        UNION ALL SELECT user_id, 'all', 'all' FROM app_users
        UNION ALL SELECT NULL, 'all', 'all'
    ) LEFT JOIN app_users USING (user_id) GROUP BY segment_col, segment_value
),
tested AS (SELECT *, {sql.two_sided_p("z_stat")} AS p_value FROM counts)
SELECT *, coalesce(p_value < 0.001, false) AS mismatch FROM tested
"""


def ab_stratified_lift(
    spark: SparkSession, data_dir: DataDir, strata: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Estimate lift adjusted for chance imbalance in device, channel and country between arms."""
    return experiment_diagnostics.ab_stratified_lift(
        _load_activation_features(spark, data_dir), strata
    )


AB_STRATIFIED_LIFT_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE},
strata AS (
    SELECT {arm_counts_sql("activated")}, n_control + n_treatment AS n
    FROM features GROUP BY device, acquisition_channel, country
),
matched AS (
    SELECT count(*) AS n_strata, coalesce(sum(n), 0)::BIGINT AS n_users,
        sum(n_control * n_treatment / n) AS weight,
        sum((k2 * n_control - k1 * n_treatment) / n) / weight AS lift,
        sum((n_treatment ** 2 * k1 - n_control ** 2 * k2
            + n_treatment * n_control * (n_control - n_treatment) / 2) / n ** 2) AS p,
        sum((k2 * (n_control - k1) + k1 * (n_treatment - k2)) / (2 * n)) AS q,
        1.96 * sqrt(abs(lift * p + q)) / weight AS margin
    FROM strata WHERE n_control > 0 AND n_treatment > 0
)
SELECT n_strata, n_users,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM strata) - n_users AS n_unmatched,
    (SELECT {sql.percent("sum(k2)", "sum(n_treatment)")}
        - {sql.percent("sum(k1)", "sum(n_control)")} FROM strata) AS plain_lift_pp,
    100 * lift AS stratified_lift_pp,
    100 * (lift - margin) AS ci_low_pp, 100 * (lift + margin) AS ci_high_pp
FROM matched
"""


def ab_guardrails(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check whether the treatment increases AI cost per user, error rate or latency."""
    inputs = Inputs(spark, data_dir)
    return experiment_diagnostics.ab_guardrails(inputs.users, inputs.events)


AB_GUARDRAILS_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.TELEMETRY_CTE},
per_user AS (
    SELECT user_id, experiment_group AS arm,
        count(*) FILTER (event_name = 'ai_query_submitted') AS queries,
        count(*) FILTER (status <> 'ok') AS errors, count(status) AS statuses,
        coalesce(sum(latency), 0) AS waited, count(latency) AS timed
    FROM app_users LEFT JOIN telemetry USING (user_id) GROUP BY user_id, arm
),
pairs AS (
    SELECT arm, 'cost_per_user' AS metric, 0.012 * queries::DOUBLE AS y, 1 AS x FROM per_user
    UNION ALL SELECT arm, 'error_rate', errors, statuses FROM per_user
    UNION ALL SELECT arm, 'latency_ms', waited, timed FROM per_user
),
levels AS (SELECT arm, metric, sum(y) / nullif(sum(x), 0) AS r FROM pairs GROUP BY ALL),
arms AS (
    SELECT arm, metric, r, var_samp(y - r * x) / count(*) / pow(avg(x), 2) AS v
    FROM pairs JOIN levels USING (arm, metric) GROUP BY arm, metric, r
)
SELECT m.metric, c.r AS control_value, t.r AS treatment_value, t.r - c.r AS difference,
    sqrt(c.v + t.v) AS std_error, coalesce(difference > 1.96 * std_error, false) AS worsened
FROM (VALUES ('cost_per_user'), ('error_rate'), ('latency_ms')) m(metric)
LEFT JOIN arms c ON c.metric = m.metric AND c.arm = 'control'
LEFT JOIN arms t ON t.metric = m.metric AND t.arm = 'treatment'
"""


def ab_sequential(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run a sequential A/B test with always-valid p-values, allowing daily monitoring."""
    inputs = Inputs(spark, data_dir)
    return experiment_diagnostics.ab_sequential(inputs.users, inputs.events)


AB_SEQUENTIAL_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
completions AS (
    SELECT user_id, min(event_ts)::DATE AS completed FROM clean
    WHERE event_name = 'onboarding_completed' GROUP BY user_id
),
counts AS (
    SELECT look_date, {arm_counts_sql("completed <= look_date")}
    FROM (SELECT DISTINCT signup_date AS look_date FROM app_users)
    JOIN app_users ON signup_date <= look_date LEFT JOIN completions USING (user_id)
    GROUP BY look_date
),
looks AS (
    SELECT *, k1 / nullif(n_control, 0) AS p1, k2 / nullif(n_treatment, 0) AS p2,
        nullif(p1 * (1 - p1) / n_control + p2 * (1 - p2) / n_treatment, 0) AS v,
        least(1, sqrt((v + 0.0025) / v) * exp(-0.0025 * pow(p2 - p1, 2) / (2 * v * (v + 0.0025))))
            AS p
    FROM counts
)
SELECT look_date, n_control, n_treatment, k1 AS activated_control, k2 AS activated_treatment,
    min(if(p < 1e-300, 0, p)) OVER (ORDER BY look_date) AS always_valid_p,
    always_valid_p < 0.05 AS can_stop
FROM looks
"""


def ab_incremental_roi(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the treatment's incremental revenue with its incremental AI cost."""
    features = Inputs(spark, data_dir).features("subscribed", "ai_query_count")
    return experiment_diagnostics.ab_incremental_roi(features)


AB_INCREMENTAL_ROI_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE},
money AS (
    SELECT experiment_group = 'control' AS c, experiment_group = 'treatment' AS t,
        29 * subscribed::INT AS revenue, ai_query_count AS queries,
        revenue - 0.012 * queries::DOUBLE AS net
    FROM features
),
lifts AS (
    SELECT count(*) FILTER (c) AS n_control, count(*) FILTER (t) AS n_treatment,
        avg(revenue) FILTER (t) - avg(revenue) FILTER (c) AS revenue_lift_usd,
        0.012 * (avg(queries) FILTER (t) - avg(queries) FILTER (c)) AS cost_lift_usd,
        revenue_lift_usd - cost_lift_usd AS net_lift_usd,
        1.96 * sqrt(var_samp(net) FILTER (c) / n_control + var_samp(net) FILTER (t) / n_treatment)
            AS margin
    FROM money
)
SELECT * EXCLUDE (margin), net_lift_usd - margin AS net_ci_low_usd,
    net_lift_usd + margin AS net_ci_high_usd,
    CASE WHEN cost_lift_usd > 0 THEN 100 * net_lift_usd / cost_lift_usd END AS incremental_roi_pct
FROM lifts
"""


def ab_bootstrap_interval(
    spark: SparkSession,
    data_dir: DataDir,
    segment_by: Sequence[str] = ("device",),
    resamples: int = 1000,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the relative lift, overall and per segment."""
    return experiment_diagnostics.ab_bootstrap_interval(
        _load_activation_features(spark, data_dir), segment_by, resamples
    )
