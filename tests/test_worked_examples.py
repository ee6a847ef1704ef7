"""Tests comparing reports on small synthetic datasets with hand-calculated results."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    parse_timestamp,
    make_event,
    make_events_df,
    make_df,
    user,
    make_users_df,
    write_raw_tables,
)
from tests.comparison import assert_same_rows
from waymark.operators import (
    assistant,
    economics,
    engagement,
    experiment_diagnostics,
    experiments,
    features,
)
from waymark.plans.etl import etl_processed_tables
from waymark.plans.incremental import incremental_event_merge
from waymark.plans.refresh import ensure_processed_tables
from waymark.reports.experiments import ab_stratified_lift
from waymark.reports.quality import event_volume_alerts

START = "subscription_started"
CANCEL = "subscription_cancelled"
QUERY = "ai_query_submitted"
RESPONSE = "ai_response_received"
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def make_arm_users(control_ids: str, treatment_ids: str, **overrides) -> list[dict]:
    """Build one user per character in each arm's ID string."""
    arms = dict.fromkeys(control_ids, "control") | dict.fromkeys(
        treatment_ids, "treatment"
    )
    return [
        user(user_id, experiment_group=arm, **overrides)
        for user_id, arm in arms.items()
    ]


def make_horizon(timestamp: str):
    return lit(timestamp).cast("timestamp_ntz")


BILLING_EVENTS = [
    make_event("a", START, "2025-01-05"),
    make_event("a", START, "2025-01-20"),
    make_event("a", CANCEL, "2025-02-10"),
    make_event("a", START, "2025-03-01"),
    make_event("b", START, "2025-01-10"),
    make_event("c", START, "2025-02-01"),
    make_event("c", CANCEL, "2025-02-02"),
    make_event("d", CANCEL, "2025-02-15"),
    *[make_event("d", QUERY, "2025-02-20") for _ in range(250)],
]


def test_monthly_economics(spark):
    assert_same_rows(
        economics.monthly_economics(make_events_df(spark, BILLING_EVENTS)).collect(),
        [
            (JANUARY, 2, 2, 0, 58.0, 0.0, 58.0),
            (FEBRUARY, 1, 0, 1, 29.0, 3.0, 26.0),
            (MARCH, 2, 1, 0, 58.0, 0.0, 58.0),
        ],
    )


def test_subscription_survival(spark):
    # The subscriptions last 36 days (cancelled), 50 days (censored) and 1 day (cancelled).
    curve = economics.subscription_survival(
        make_events_df(spark, BILLING_EVENTS), make_horizon("2025-03-01")
    )
    assert_same_rows(
        curve.collect(),
        [
            (False, 1, 3, 1, 0, 2 / 3),
            (False, 36, 2, 1, 0, 1 / 3),
            (False, 50, 1, 0, 1, 1 / 3),
        ],
    )


def test_guardrails(spark):
    def make_response(user_id: str, status: str, latency_ms: int) -> dict:
        return make_event(
            user_id,
            RESPONSE,
            properties=f'{{"status":"{status}","latency_ms":{latency_ms}}}',
        )

    events = [make_event(user_id, QUERY) for user_id in "aaccccdddd"]
    events += [make_response("a", "ok", 100), make_response("b", "ok", 300)]
    events += [
        make_response("c", "ok", 500),
        make_response("c", "error", 500),
        make_response("d", "timeout", 500),
    ]
    tables = make_users_df(spark, make_arm_users("ab", "cd")), make_events_df(
        spark, events
    )
    # The treatment arm's error residuals are -1/3 and 1/3, with a mean of 1.5 responses per user.
    assert_same_rows(
        experiment_diagnostics.ab_guardrails(*tables).collect(),
        [
            ("cost_per_user", 0.012, 0.048, 0.036, 0.012, True),
            ("error_rate", 0.0, 2 / 3, 2 / 3, 2 / 9, True),
            ("latency_ms", 200.0, 500.0, 300.0, 100.0, True),
        ],
    )


@pytest.mark.parametrize(
    "tail", [',"error":{"code":1}', ',"complete":true}', "{}", ",{}", "]"]
)
def test_json_with_trailing_content_parses_as_null(spark, tail):
    # Deliberately malformed JSON.
    malformed_event = make_event(
        "a", RESPONSE, properties='{"model":"m","status":"error","latency_ms":5}' + tail
    )
    row = assistant.with_telemetry(make_events_df(spark, [malformed_event])).first()
    assert (row.model, row.failed, row.latency_ms) == (None, None, None)


def test_sequential_interim_analyses(spark):
    users = [
        user(f"{arm}{i}", "2025-01-01", experiment_group=arm)
        for arm in ("control", "treatment")
        for i in range(100)
    ] + [user("late", "2025-01-03")]
    activated_ids = [f"control{i}" for i in range(20)] + [
        f"treatment{i}" for i in range(80)
    ]
    events = [
        make_event(user_id, "onboarding_completed", "2025-01-02")
        for user_id in activated_ids
    ]
    tables = make_users_df(spark, users), make_events_df(spark, events)
    interim_results = experiment_diagnostics.ab_sequential(*tables)
    # The lift is 0.6 with variance 0.0032, or 0.0057 after adding the prior variance.
    p_value = math.sqrt(57 / 32) * math.exp(-0.0025 * 0.36 / (2 * 0.0032 * 0.0057))
    first, second = sorted(interim_results.collect())
    assert first == (JANUARY, 100, 100, 0, 0, 1.0, False)
    assert second == (
        date(2025, 1, 3),
        100,
        100,
        20,
        80,
        pytest.approx(p_value, 1e-9, 0),
        True,
    )


def test_incremental_roi(spark):
    schema = "experiment_group string, subscribed boolean, ai_query_count bigint"
    rows = [("control", False, 0), ("control", False, 500), ("holdout", True, 9)]
    rows += [("treatment", True, 1000), ("treatment", False, 0)]
    # Net values are 0 and -6 versus 17 and 0, so the variances of the means are 9 and 72.25.
    margin = 1.96 * math.sqrt(81.25)
    assert_same_rows(
        experiment_diagnostics.ab_incremental_roi(
            make_df(spark, schema, rows)
        ).collect(),
        [(2, 2, 14.5, 3.0, 11.5, 11.5 - margin, 11.5 + margin, 1150 / 3)],
    )


def test_holm_and_benjamini_hochberg(spark):
    schema = "segment_col string, segment_value string, absolute_lift_pp double, p_value double"
    p_values = {"a": 0.01, "b": 0.02, "c": 0.02, "d": 0.6, "untested": None}
    segment_results = make_df(
        spark, schema, [("country", segment, 1.0, p) for segment, p in p_values.items()]
    )
    assert_same_rows(
        [
            row[4:]
            for row in experiments.correct_for_multiple_tests(segment_results).collect()
        ],
        [
            (0.04, 0.08 / 3, True, True),
            (0.06, 0.08 / 3, False, True),
            (0.06, 0.08 / 3, False, True),
            (0.6, 0.6, False, False),
        ],
    )


@pytest.mark.parametrize("scale", [1, 10])
def test_stratification_removes_lift_caused_by_covariate_imbalance(spark, scale):
    cells = [("keen", "control", 9, 10), ("idle", "control", 10, 100)]
    cells += [("keen", "treatment", 90, 100), ("idle", "treatment", 1, 10)]
    rows = [
        (stratum, arm, i < k) for stratum, arm, k, n in cells for i in range(n)
    ] * scale
    users = make_df(
        spark, "device string, experiment_group string, activated boolean", rows
    )
    result = experiment_diagnostics.ab_stratified_lift(users, ["device"]).first()
    # Both strata have variance 0.09 / 10 + 0.09 / 100 and equal weight.
    margin = 196 * math.sqrt(0.0099 / 2 / scale)
    assert result == pytest.approx(
        (2, 220 * scale, 0, 65.4545, 0, -margin, margin), abs=1e-4
    )


def test_stratified_lift_supports_many_strata_on_small_sample(spark, sample_dir):
    result = ab_stratified_lift(spark, sample_dir).first()
    assert result.n_strata > 20 and 0 < result.n_unmatched < result.n_users / 4


def test_growth_accounting(spark):
    visits = [("a", 6), ("a", 12), ("a", 13), ("b", 7), ("b", 20), ("c", 19)]
    events = make_events_df(
        spark,
        [make_event(user_id, moment=f"2025-01-{day:02}") for user_id, day in visits],
    )
    assert sorted(
        engagement.growth_accounting(features.to_user_activity(events)).collect()
    ) == [
        (date(2025, 1, 6), 2, 2, 0, 0, 0),
        (date(2025, 1, 13), 2, 1, 1, 0, 1),
        (date(2025, 1, 20), 1, 0, 0, 1, 2),
        (date(2025, 1, 27), 0, 0, 0, 0, 1),
    ]


def test_ai_value_chain(spark):
    def make_task_events(user_id: str, day: str, *follow_ups: str) -> list[dict]:
        return [
            make_event(user_id, event_name, day) for event_name in (QUERY, *follow_ups)
        ]

    events = make_task_events(
        "a", "2025-01-07", RESPONSE, "output_saved"
    ) + make_task_events("a", "2025-01-31")
    events += make_task_events("b", "2025-01-01", "output_saved") + make_task_events(
        "stranger", "2025-01-01"
    )
    events += [
        *make_task_events("c", "2025-01-08", RESPONSE, "output_saved"),
        make_event("c", START),
    ]
    tables = make_users_df(spark, map(user, "abcd")), make_events_df(spark, events)
    assert_same_rows(
        assistant.ai_value_chain(*tables).drop("note").collect(),
        [
            ("succeeded", 1, 2, 1, 100.0, 0.0, 0.0, 0.024, 0.024),
            ("tried", 1, 1, 0, 0.0, 0.0, 0.0, 0.012, None),
            ("no_use", 2, 1, 1, 0.0, 50.0, 29.0, 0.012, 0.012),
        ],
    )


def test_volume_alerts_detect_day_with_no_events(spark, tmp_path):
    volumes = {
        0: 10,
        7: 30,
        14: 40,
        21: 90,
        1: 1,
        29: 30,
        2: 20,
        9: 20,
        16: 20,
        30: 40,
        31: 29,
    }
    days = [
        f"{JANUARY + timedelta(day)}" for day, n in volumes.items() for _ in range(n)
    ]
    events = [
        *(make_event("a", moment=day) for day in days),
        make_event("a", "unplanned"),
    ]
    raw_dir = write_raw_tables(
        tmp_path, app_events=events, event_kinds=[("app_opened", "app", None)]
    )
    rows = sorted(event_volume_alerts(spark, raw_dir).collect())
    assert [row.status for row in rows[:28]] == ["no_history"] * 28
    assert [row[2:] for row in rows[28:]] == [
        (0, 35.0, "drop"),
        (30, 0.0, "spike"),
        (40, 20.0, "normal"),
        (29, 0.0, "too_few"),
    ]
