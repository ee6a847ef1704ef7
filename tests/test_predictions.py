"""Tests for the logistic models: convergence, holdout accuracy and data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import make_event, make_events_df, make_df, user, make_users_df
from tests.comparison import assert_same_rows, run_sql
from waymark.definitions import SIGNUP_TRAITS
from waymark.operators import predictions
from waymark.operators.logistic import area_under_roc, fit_logistic, encode_indicators
from waymark.reports import predictions as reports
from waymark.reports import sql_fragments as sql
from waymark.reports.experiments import ab_test
from waymark.reports.inputs import Inputs
from waymark.reports.retention import adjusted_adopter_retention


def gradient_descent(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic model with momentum and return each row's log odds."""
    design = np.column_stack([np.ones(len(features)), features])
    beta, velocity = np.zeros((2, design.shape[1]))
    for _ in range(8000):
        errors = 1 / (1 + np.exp(-design @ beta)) - labels
        velocity = 0.97 * velocity - 0.5 * (
            errors @ design / len(design) + 0.001 * np.r_[0, beta[1:]]
        )
        beta = beta + velocity
    return design @ beta


def pairwise_auc(scores: pd.Series, labels: pd.Series) -> float:
    margins = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(margins).mean() + 1) / 2


def test_adjusted_retention_matches_reference_fit(spark, awkward_dir):
    columns, rows = run_sql(
        awkward_dir,
        f"""WITH {sql.CLEAN_EVENTS_CTE}, {sql.FEATURES_CTE}, {sql.ACTIVE_DAYS_CTE}
        SELECT *, user_id IN (SELECT user_id FROM active_days WHERE day = 30) AS kept
        FROM features""",
    )
    users = pd.DataFrame(rows, columns=[name for name, _ in columns])
    features = pd.get_dummies(users[["activated", *SIGNUP_TRAITS]]).to_numpy(float)
    is_adopter = users["ai_adopter"].to_numpy()
    retained_pct = 100 * users["kept"].to_numpy()
    odds = np.exp(gradient_descent(features, is_adopter))
    adjusted_rate = np.average(retained_pct[~is_adopter], weights=odds[~is_adopter])
    group_sizes = (is_adopter.sum(), (~is_adopter).sum())
    raw_rates = (retained_pct[is_adopter].mean(), retained_pct[~is_adopter].mean())
    result = adjusted_adopter_retention(spark, awkward_dir).first()
    assert tuple(result) == pytest.approx(
        (*group_sizes, *raw_rates, adjusted_rate), rel=1e-9
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("app_opened", (0, 1, None, 100.0, None)),
        ("ai_assistant_opened", (1, 0, 100.0, None, None)),
    ],
)
def test_adjusted_retention_is_null_when_a_group_is_empty(spark, name, expected):
    users = make_users_df(spark, [user("a")])
    events = make_events_df(spark, [make_event("a", name, "2025-01-31")])
    assert (
        tuple(predictions.adjusted_adopter_retention(users, events).first()) == expected
    )


def test_fit_handles_rare_categories_and_perfect_separation(spark):
    rows = [
        ("common", False, 10**9),
        ("telling", True, 10**7),
        ("stray", True, 1),
        (None, False, 5),
    ]
    df = make_df(spark, "trait string, label boolean, users bigint", rows)
    indicators = encode_indicators(["trait"])
    probability = fit_logistic(df, "label", indicators, weight="users").chance(
        indicators
    )
    predicted = df.agg(F.sum(probability * col("users"))).first()[0]
    assert predicted == pytest.approx(10**7 + 1, rel=1e-9)


def test_auc_is_exact_for_close_and_tied_scores(spark):
    scores = [(False, 1e-7, 0), (False, 2e-7, 1), (True, 3e-7, 1), (True, 4e-7, 2)]
    df = make_df(spark, "label boolean, tiny double, tied int", scores)
    auc_rows = area_under_roc(df, "label", ["tiny", "tied"]).collect()
    assert sorted(auc_rows) == [("tied", 2, 2, 0.875), ("tiny", 2, 2, 1.0)]


def test_candidates_and_labels_respect_window_boundaries(spark):
    subscribed_at = {
        "before signup": "2024-12-30",
        "day 6": "2025-01-07 23:59",
        "day 7": "2025-01-08",
        "day 30": "2025-01-31 23:59",
        "day 31": "2025-02-01",
    }
    events = [
        make_event(user_id, "subscription_started", ts)
        for user_id, ts in subscribed_at.items()
    ]
    events += [
        make_event("day 7", moment=day)
        for day in ("2024-12-31", "2025-01-01", "2025-01-07")
    ]
    users = make_users_df(
        spark, [user(user_id) for user_id in (*subscribed_at, "silent")]
    )
    candidates = predictions.subscription_candidates(
        users, make_events_df(spark, events)
    )
    assert_same_rows(
        candidates.select("user_id", "label", "first_week_events").collect(),
        [
            ("day 7", True, 2),
            ("day 30", True, 0),
            ("day 31", False, 0),
            ("silent", False, 0),
        ],
    )


def test_propensity_model_generalises_to_later_signups(spark, large_sample_dir, caplog):
    caplog.set_level("INFO", reports.__name__)
    scores = reports.subscription_propensity(spark, large_sample_dir)
    users = scores.toPandas()
    assert users["score"].between(0, 1).all()
    exact_auc = {
        name: pairwise_auc(users[name], users["label"])
        for name in ("score", "first_week_events")
    }
    assert exact_auc["score"] >= max(0.7, exact_auc["first_week_events"] - 0.05)
    logged_auc = dict(
        record.args for record in caplog.records if record.name == reports.__name__
    )
    assert logged_auc == pytest.approx(exact_auc, abs=1e-12)
    class_counts = users["label"].sum(), (~users["label"]).sum()
    assert_same_rows(
        reports.subscription_propensity_accuracy(spark, large_sample_dir).collect(),
        [
            (name, *map(int, class_counts), float(auc))
            for name, auc in exact_auc.items()
        ],
    )


def test_scores_have_no_leakage_from_plan_or_future_events(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    scores = predictions.subscription_propensity(inputs.users, inputs.events)
    scored_users = inputs.users.join(scores.select("user_id"), "user_id").select(
        "user_id", "signup_date"
    )
    truncated_events = inputs.events.join(scored_users, "user_id", "left").where(
        "signup_date IS NULL OR datediff(to_date(event_ts), signup_date) < 7"
    )
    leak_free_scores = predictions.subscription_propensity(
        inputs.users.drop("plan"), truncated_events.drop("signup_date")
    )
    assert_same_rows(
        leak_free_scores.drop("label").collect(), scores.drop("label").collect()
    )


def test_uplift_recovers_simulated_effect_and_validates_on_holdout(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(8000):
        arm = ("control", "treatment")[i % 2]
        device = ("desktop", "mobile")[i // 2 % 2]
        probability = 0.4 + 0.3 * (arm == "treatment" and device == "mobile")
        rows.append((str(i), arm, device, bool(rng.random() < probability)))
    rows.append(("outsider", None, "watch", True))
    features = make_df(
        spark,
        "user_id string, experiment_group string, device string, activated boolean",
        rows,
    )

    scored = predictions.activation_uplift(features, features, ["device"])
    uplift = dict(scored.select("device", "uplift").distinct().collect())
    assert uplift["desktop"] == pytest.approx(0, abs=0.05)
    assert uplift["mobile"] == pytest.approx(0.3, abs=0.05)
    assert uplift["desktop"] < uplift["watch"] < uplift["mobile"]

    bands = sorted(predictions.uplift_validation(features, ["device"]).collect())
    assert sum(band.n_control + band.n_treatment for band in bands) == 8000
    assert bands[0].ci_high_pp < bands[-1].ci_low_pp


def test_propensity_model_outperforms_event_count_baseline(spark):
    rng = np.random.default_rng(4)
    users = [user("odd", "2025-02-01", country="never seen"), user("blank")]
    events = []
    for i in range(600):
        user_id = str(i)
        month = 1 + i % 2
        is_engaged = rng.random() < 0.4
        users.append(user(user_id, f"2025-0{month}-01", country="US"))
        events.append(
            make_event(
                user_id, "output_saved" if is_engaged else None, f"2025-0{month}-02"
            )
        )
        if rng.random() < (0.8 if is_engaged else 0.05):
            events.append(
                make_event(user_id, "subscription_started", f"2025-0{month}-20")
            )
    tables = make_users_df(spark, users), make_events_df(spark, events)
    scored = predictions.subscription_propensity(*tables).toPandas()
    assert len(scored) == 301 and scored["score"].between(0, 1).all()
    assert pairwise_auc(scored["first_week_events"], scored["label"]) < 0.51
    assert pairwise_auc(scored["score"], scored["label"]) > 0.85


def test_uplift_scores_all_users_and_matches_observed_arm_rates(spark, awkward_dir):
    scored = reports.activation_uplift(spark, awkward_dir).toPandas()
    observed = ab_test(spark, awkward_dir).first()
    assert len(scored) == Inputs(spark, awkward_dir).users.count()
    assert list(scored["targeted"]) == list(
        scored["chance_treatment"] > scored["chance_control"]
    )
    for arm in ("control", "treatment"):
        predicted = (
            100 * scored.loc[scored["experiment_group"] == arm, f"chance_{arm}"].mean()
        )
        assert predicted == pytest.approx(observed[f"{arm}_rate_pct"], abs=0.005)


@pytest.mark.parametrize(
    "report",
    [reports.subscription_propensity_accuracy, reports.activation_uplift_validation],
)
def test_validation_reports_are_empty_without_users(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "outcomes",
    [
        [("treatment", True), ("treatment", False)],
        [("control", True), ("control", False)],
        [("control", False), ("treatment", True)],
    ],
)
def test_uplift_returns_valid_probabilities_for_degenerate_experiments(spark, outcomes):
    rows = [(*outcome, None) for outcome in outcomes]
    features = make_df(
        spark, "experiment_group string, activated boolean, device string", rows
    )
    scored = predictions.activation_uplift(features, features, ["device"]).toPandas()
    assert (
        scored[["chance_control", "chance_treatment"]].stack().between(0, 1).sum() == 4
    )
