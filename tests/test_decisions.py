"""Tests for recommendation rules and RICE scores."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.builders import make_event, make_events_df, make_df, user, make_users_df
from waymark.operators import decisions
from waymark.operators.experiments import with_two_proportion_test
from waymark.operators.funnels import find_bottleneck_stage
from waymark.operators.grouping import create_single_row_df

SCORECARD_SCHEMA = (
    "k_control bigint, n_control bigint, k_treatment bigint, n_treatment bigint, "
    "ai_adoption_pct double, roi_pct double, has_caveat boolean"
)


def make_scorecard(
    spark,
    stages=(1000, 800, 300, 250, 100, 80),
    treated=590,
    adoption=25.0,
    roi=50.0,
    caveat=False,
):
    metrics_df = make_df(
        spark, SCORECARD_SCHEMA, [(500, 1000, treated, 1000, adoption, roi, caveat)]
    )
    stage_counts = lit(list(stages))
    return with_two_proportion_test(metrics_df).withColumns(
        {"stage_counts": stage_counts, "weakest": find_bottleneck_stage(stage_counts)}
    )


def get_finding(spark, rule, **evidence):
    findings = decisions.apply_rules(make_scorecard(spark, **evidence)).collect()
    return next((row for row in findings if row.rule_name == rule), None)


@pytest.mark.parametrize(
    ("rule", "evidence", "expected"),
    [
        ("funnel", {}, ("fix_stage", "High", 37.5)),
        ("funnel", {"stages": (100, 50, 50, 50, 50, 50)}, ("fix_stage", "Medium", 50)),
        ("funnel", {"stages": (100, 60, 60, 60, 60, 60)}, None),
        ("experiment", {}, ("roll_out", "High", 9)),
        ("experiment", {"caveat": True}, ("roll_out", "Medium", 9)),
        ("experiment", {"treated": 505}, ("hold", "Medium", 0.5)),
        ("experiment", {"treated": 400}, None),
        ("ai_feature", {}, ("keep_investing", "Medium", 25)),
        ("ai_feature", {"adoption": 20.0}, ("improve_discovery", "Medium", 20)),
        ("ai_feature", {"roi": 0.0}, None),
        ("ai_feature", {"roi": None}, None),
    ],
)
def test_rules_produce_expected_recommendations(spark, rule, evidence, expected):
    finding = get_finding(spark, rule, **evidence)
    assert (
        finding and (finding.recommendation, finding.confidence, finding.evidence_value)
    ) == expected


def test_finding_includes_evidence(spark):
    funnel_finding = get_finding(spark, "funnel")
    assert funnel_finding.stage == "onboarding_completed"
    assert (
        "onboarding_completed" in funnel_finding.message
        and "37.50%" in funnel_finding.message
    )
    assert get_finding(spark, "ai_feature").evidence == {
        "ai_adoption_pct": 25,
        "roi_pct": 50,
    }


def test_segment_without_lift_adds_rollout_caveat(spark):
    successes = {
        ("control", "desktop"): 10,
        ("treatment", "desktop"): 38,
        ("control", "mobile"): 20,
        ("treatment", "mobile"): 20,
    }
    users, events = [], []
    for (arm, device), n_activated in successes.items():
        user_ids = [f"{arm}-{device}-{number}" for number in range(40)]
        users += [
            user(user_id, experiment_group=arm, device=device, country="US")
            for user_id in user_ids
        ]
        events += [
            make_event(user_id, "onboarding_completed")
            for user_id in user_ids[:n_activated]
        ]
    tables = make_users_df(spark, users), make_events_df(spark, events)
    for caveat_by, expected in (
        ("device", (True, "Medium")),
        ("country", (False, "High")),
    ):
        findings = decisions.recommendations(*tables, caveat_by)
        [rollout] = findings.filter("recommendation = 'roll_out'").collect()
        assert (rollout.has_caveat, rollout.confidence) == expected


def compute_rice_score(spark, *estimates):
    return (
        create_single_row_df(spark)
        .select(decisions.rice_score(*map(lit, estimates)))
        .first()[0]
    )


def test_rice_score(spark):
    assert compute_rice_score(spark, 1000, 2.0, 0.8, 4.0) == 400
    assert compute_rice_score(spark, 3, 0.5, 0.3, 1.0) == 0.5


def test_rice_score_rejects_zero_effort(spark):
    with pytest.raises(PySparkException, match="effort"):
        compute_rice_score(spark, 1000, 2.0, 0.8, 0.0)


def test_roadmap_is_ranked_by_descending_rice_score(spark):
    stages = (20000, 17013, 11369, 9145, 5053, 2511)
    roadmap = decisions.rice_roadmap(make_scorecard(spark, stages))
    ranking = roadmap.select(
        "initiative", "rice_score", "rice_rank", "confidence_basis"
    )
    assert ranking.collect() == [
        ("onboarding", 15311.7, 1, "experiment"),
        ("pricing", 4000.0, 2, "estimate"),
        ("ai_capabilities", 1515.9, 3, "estimate"),
        ("ai_latency", 842.2, 4, "estimate"),
        ("collaboration", 133.3, 5, "estimate"),
    ]
