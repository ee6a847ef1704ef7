"""Tests for A/B experiment analysis against known expected values."""

import math

import numpy as np
import pytest

from tests.builders import make_df
from tests.comparison import assert_same_rows
from waymark.operators import experiment_diagnostics, experiments

COUNTS_SCHEMA = (
    "k_control bigint, n_control bigint, k_treatment bigint, n_treatment bigint"
)
FEATURES_SCHEMA = (
    "user_id string, experiment_group string, device string, activated boolean"
)


def run_two_proportion_test(spark, *counts):
    return experiments.with_two_proportion_test(make_df(spark, COUNTS_SCHEMA, [counts]))


def make_experiment_users(spark, group_counts):
    """Build a user features DataFrame from ``{(arm, device): (successes, size)}``."""
    rows = [
        (f"{arm}-{device}-{i}", arm, device, i < successes)
        for (arm, device), (successes, size) in group_counts.items()
        for i in range(size)
    ]
    return make_df(spark, FEATURES_SCHEMA, rows)


@pytest.mark.parametrize(
    ("counts", "figures", "p_value"),
    [
        (
            (782, 1512, 907, 1488),
            (51.72, 60.95, 9.23, 17.86, 5.7, 12.77, 5.099, 0.186),
            3.4228e-07,
        ),
        (
            (5320, 9906, 6049, 10094),
            (53.7, 59.93, 6.22, 11.59, 4.85, 7.59, 8.882, 0.126),
            6.5502e-19,
        ),
        ((500, 1000, 500, 1000), (50, 50, 0, 0, -4.38, 4.38, 0, 0), 1),
        (
            (400, 1000, 600, 1000),
            (40, 60, 20, 50, 15.71, 24.29, 8.944, 0.403),
            3.7441e-19,
        ),
        ((20, 50, 40, 50), (40, 80, 40, 100, 22.47, 57.53, 4.082, 0.845), 4.4557e-05),
        ((0, 50, 0, 50), (0, 0, 0, None, 0, 0, None, 0), None),
        ((0, 0, 5, 50), (None, 10, None, None, None, None, None, None), None),
    ],
)
def test_two_proportion_test(spark, counts, figures, p_value):
    result = run_two_proportion_test(spark, *counts).first()
    assert (
        tuple(result[name] for name in experiments.AB_TEST_COLUMNS if name != "p_value")
        == figures
    )
    assert result.p_value == (p_value and pytest.approx(p_value, rel=1e-4, abs=0))


def test_large_user_counts_do_not_overflow(spark):
    result = run_two_proportion_test(
        spark, 2 * 10**10, 4 * 10**10, 3 * 10**10, 5 * 10**10
    ).first()
    assert (result.absolute_lift_pp, result.relative_lift_pct, result.p_value) == (
        10,
        20,
        0,
    )


def test_ab_by_segment_requires_thirty_users_per_arm(spark):
    group_counts = {
        ("control", "desktop"): (20, 50),
        ("treatment", "desktop"): (40, 50),
        ("control", "mobile"): (12, 30),
        ("treatment", "mobile"): (12, 30),
        ("control", "tablet"): (1, 29),
        ("treatment", "tablet"): (40, 50),
        ("holdout", "watch"): (1, 1),
        ("control", None): (1, 1),
    }
    result = experiments.ab_by_segment(
        make_experiment_users(spark, group_counts), ["device"]
    )
    assert_same_rows(
        result.select("segment_value", "too_small", "absolute_lift_pp").collect(),
        [
            ("desktop", False, 40.0),
            ("mobile", False, 0.0),
            ("tablet", True, None),
            ("watch", True, None),
        ],
    )


def test_ab_by_segment_rejects_unknown_segment_column(spark):
    with pytest.raises(ValueError, match="browser"):
        experiments.ab_by_segment(make_experiment_users(spark, {}), ["browser"])


@pytest.mark.parametrize(
    ("segments", "verdict", "words"),
    [
        ([(15.0, 0.01), (-2.0, 0.6)], "opposite_direction", "opposite direction"),
        ([(9.0, 0.01), (0.0, None)], "opposite_direction", "not significant"),
        ([(9.0, 0.01), (8.0, 0.02)], "consistent", "8.00 to 9.00"),
        ([(16.06, 0.01), (6.06, 0.02)], "uneven", "uneven"),
        ([(None, None)], "no_data", "too small"),
    ],
)
def test_heterogeneity(spark, segments, verdict, words):
    schema = "segment_col string, absolute_lift_pp double, p_value double"
    segment_results_df = make_df(
        spark, schema, [("device", *segment) for segment in segments]
    )
    [result] = experiments.with_heterogeneity_summary(
        experiments.assess_heterogeneity(segment_results_df, ["device"])
    ).collect()
    assert result.verdict == verdict
    assert words in result.summary


@pytest.mark.parametrize(
    ("counts", "conclusion", "quoted"),
    [
        (
            (20, 50, 40, 50),
            "effect",
            ["40.00", "22.47", "57.53", "0.845", "4.456e-05", "excludes"],
        ),
        ((40, 50, 20, 50), "effect", ["-40.00"]),
        (
            (20, 50, 22, 50),
            "inconclusive",
            ["0.6853", "not statistically", "does not exclude"],
        ),
        ((0, 0, 0, 0), "inconclusive", ["undefined"]),
    ],
)
def test_interpretation_includes_computed_statistics(spark, counts, conclusion, quoted):
    result = experiments.with_interpretation(
        run_two_proportion_test(spark, *counts)
    ).first()
    assert result.conclusion == conclusion
    assert all(text in result.interpretation for text in [*quoted, "Guardrails"])


def test_bootstrap_interval_matches_user_level_resampling(spark):
    group_counts = {
        ("control", "mobile"): (90, 200),
        ("treatment", "mobile"): (130, 220),
        ("holdout", "mobile"): (5, 40),
        ("control", "tablet"): (29, 80),
        ("treatment", "tablet"): (40, 80),
    }
    features_df = make_experiment_users(spark, group_counts)
    results = experiment_diagnostics.ab_bootstrap_interval(features_df).collect()
    by_segment = {row.segment_value: row for row in results}

    mobile_pdf = features_df.where("device = 'mobile'").toPandas()
    arms = mobile_pdf["experiment_group"].to_numpy()
    activated = mobile_pdf["activated"].to_numpy()
    indices = np.random.default_rng(0).integers(
        len(mobile_pdf), size=(4000, len(mobile_pdf))
    )
    control_rates, treatment_rates = (
        ((arms == arm) & activated)[indices].sum(axis=1)
        / (arms == arm)[indices].sum(axis=1)
        for arm in ("control", "treatment")
    )
    low, high = np.log(np.percentile(treatment_rates / control_rates, [2.5, 97.5]))
    actual = by_segment["mobile"]
    bounds = [
        math.log1p(bound / 100) for bound in (actual.ci_low_pct, actual.ci_high_pct)
    ]
    assert bounds == pytest.approx([low, high], abs=0.08 * (high - low))
    assert actual.relative_lift_pct == pytest.approx(100 * (130 / 220 / 0.45 - 1))
    assert by_segment["tablet"].ci_low_pct is None
    repartitioned = experiment_diagnostics.ab_bootstrap_interval(
        features_df.repartition(5)
    ).collect()
    assert sorted(repartitioned) == sorted(results)
