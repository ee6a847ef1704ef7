"""Rule-based recommendations and RICE prioritisation from product metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    first,
    floor,
    format_string,
    inline,
    lit,
    map_from_arrays,
    raise_error,
    struct,
    when,
)

from waymark.definitions import (
    ASSISTANT_OPENED,
    FUNNEL_STAGES,
    ONBOARDING_STARTED,
    SIGNIFICANCE_LEVEL,
    SIGNUP,
    TRAIT_SEGMENTS,
)
from waymark.functions.columns import alias_columns, count_rows, is_true
from waymark.functions.ratios import percent
from waymark.operators.economics import roi_metrics, usage_aggregates
from waymark.operators.experiments import (
    arm_counts,
    is_significant,
    too_small,
    with_two_proportion_test,
)
from waymark.operators.features import (
    MILESTONES,
    QUERY_COUNT,
    join_event_flags_and_counts,
)
from waymark.operators.funnels import (
    count_users_by_event,
    stage_counts,
    stage_flags,
    find_bottleneck_stage,
)
from waymark.operators.grouping import (
    SEGMENT_KEYS,
    is_overall,
    require_columns,
    aggregate_by_segment,
)

# Thresholds of the recommendation rules, in percent.
WEAK_STAGE_PCT = 60
BROKEN_STAGE_PCT = 50
HEALTHY_ADOPTION_PCT = 20

# Roadmap initiatives: name, target funnel stage, share of that stage's users reached, impact,
# confidence and effort in person-months. A confidence of None is derived from the experiment
# result; all other values are analyst estimates.
INITIATIVES = (
    ("onboarding", ONBOARDING_STARTED, 1.0, 2.0, None, 2.0),
    ("ai_capabilities", ASSISTANT_OPENED, 1.0, 2.0, 0.6, 4.0),
    ("ai_latency", ASSISTANT_OPENED, 1.0, 1.0, 0.5, 3.0),
    ("collaboration", SIGNUP, 0.08, 0.5, 0.5, 3.0),
    ("pricing", SIGNUP, 1.0, 1.0, 0.4, 2.0),
)
CONFIDENCE_IF_SIGNIFICANT = 0.9
CONFIDENCE_OTHERWISE = 0.4


def build_scorecards(
    users: DataFrame,
    events: DataFrame,
    segment_by: Sequence[str] = (),
    overall: bool = True,
) -> DataFrame:
    """Compute funnel, experiment and financial metrics in a single pass, one row per segment."""
    require_columns(users, segment_by)
    features = join_event_flags_and_counts(
        users,
        events,
        {**MILESTONES, **stage_flags()},
        QUERY_COUNT,
        keep_unknown=overall,
    )
    aggregates = {"stage_counts": stage_counts(), **arm_counts(), **usage_aggregates()}
    derived_metrics = {
        "weakest": find_bottleneck_stage(col("stage_counts")),
        "ai_adoption_pct": percent("n_adopters", "n_users", 2),
        "roi_pct": roi_metrics()["roi_pct"],
    }
    counts = aggregate_by_segment(features, segment_by, aggregates, overall)
    return with_two_proportion_test(counts).withColumns(derived_metrics)


def _build_finding(
    rule: str,
    recommendation: str,
    message: Column,
    evidence: Mapping[str, Column],
    high_confidence: Column | None = None,
    stage: Column | None = None,
    caveat: Column | None = None,
) -> Column:
    """Build a rule's result struct. The first ``evidence`` entry is the triggering metric."""
    return struct(
        lit(rule).alias("rule_name"),
        lit(recommendation).alias("recommendation"),
        when(lit(high_confidence).cast("boolean"), "High")
        .otherwise("Medium")
        .alias("confidence"),
        lit(stage).cast("string").alias("stage"),
        next(iter(evidence.values())).alias("evidence_value"),
        is_true(lit(caveat)).alias("has_caveat"),
        message.alias("message"),
        map_from_arrays(lit(list(evidence)), array(*evidence.values())).alias(
            "evidence"
        ),
    )


def _evidence_columns(*names: str) -> dict[str, Column]:
    return {name: col(name) for name in names}


def _funnel_rule() -> Column:
    stage = col("weakest.stage")
    conversion = col("weakest.conversion_from_previous_pct")
    message = format_string(
        "The funnel leaks most at %s: only %.2f%% get there from the stage before. Fix it first.",
        stage,
        conversion,
    )
    evidence = {"conversion_from_previous_pct": conversion}
    fix_stage = _build_finding(
        "funnel", "fix_stage", message, evidence, conversion < BROKEN_STAGE_PCT, stage
    )
    return when(conversion < WEAK_STAGE_PCT, fix_stage)


def _experiment_rule(caveat: Column) -> Column:
    lift = col("absolute_lift_pp")
    p_value = col("p_value")
    evidence = _evidence_columns(
        "absolute_lift_pp",
        "p_value",
        "ci_low_pp",
        "ci_high_pp",
        "control_rate_pct",
        "treatment_rate_pct",
        "cohens_h",
    )
    roll_out_message = format_string(
        "The treatment lifts activation by %.2f pp (p = %.3g, 95%% interval %.2f to %.2f). "
        "Roll it out%s.",
        lift,
        p_value,
        "ci_low_pp",
        "ci_high_pp",
        when(caveat, ", with care: at least one segment gains nothing").otherwise(""),
    )
    hold_message = format_string(
        "A difference of %.2f pp in activation could be chance (p = %.3g). Hold the rollout.",
        lift,
        p_value,
    )
    high_confidence = (col("ci_low_pp") > 0) & ~caveat
    roll_out = _build_finding(
        "experiment",
        "roll_out",
        roll_out_message,
        evidence,
        high_confidence,
        caveat=caveat,
    )
    hold = _build_finding("experiment", "hold", hold_message, evidence)
    return when(is_significant() & (lift > 0), roll_out).when(
        p_value >= SIGNIFICANCE_LEVEL, hold
    )


def _assistant_rule() -> Column:
    adoption = col("ai_adoption_pct")
    roi = col("roi_pct")
    evidence = _evidence_columns("ai_adoption_pct", "roi_pct")
    invest_message = format_string(
        "%.2f%% of users have opened the assistant and the return on its cost is %.1f%%. "
        "Keep investing in it.",
        adoption,
        roi,
    )
    discovery_message = format_string(
        "Just %.2f%% of users have opened the assistant. Make it easier to find.",
        adoption,
    )
    keep_investing = _build_finding(
        "ai_feature", "keep_investing", invest_message, evidence
    )
    improve_discovery = _build_finding(
        "ai_feature", "improve_discovery", discovery_message, evidence
    )
    has_healthy_adoption = adoption > HEALTHY_ADOPTION_PCT
    return when(has_healthy_adoption & (roi > 0), keep_investing).when(
        ~has_healthy_adoption, improve_discovery
    )


def apply_rules(scorecards: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per scorecard and triggered rule.

    ``scorecards`` is the output of :func:`build_scorecards` with an added ``has_caveat`` flag.
    Rules are evaluated independently. None covers a significant negative lift or high adoption
    with negative ROI; those cases need manual review.
    """
    findings = array(
        _funnel_rule(), _experiment_rule(col("has_caveat")), _assistant_rule()
    )
    return scorecards.select(*keys, inline(array_compact(findings)))


def recommendations(
    users: DataFrame, events: DataFrame, caveat_by: str = "device"
) -> DataFrame:
    """Return product-wide recommendations with their evidence and confidence.

    A rollout gets a caveat if any ``caveat_by`` segment with a sufficient sample size shows zero
    or negative lift.
    """
    scorecards = build_scorecards(users, events, [caveat_by])
    has_no_lift = ~is_overall() & ~too_small() & (col("absolute_lift_pp") <= 0)
    overall = scorecards.agg(
        first(when(is_overall(), struct(*scorecards.columns)), ignorenulls=True).alias(
            "card"
        ),
        (count_if(has_no_lift) > 0).alias("has_caveat"),
    )
    return apply_rules(overall.select("card.*", "has_caveat"))


def recommendations_by_segment(
    users: DataFrame, events: DataFrame, segment_by: Sequence[str] = TRAIT_SEGMENTS
) -> DataFrame:
    """Apply the rules per segment, skipping the experiment rule where an arm is too small."""
    scorecards = build_scorecards(users, events, segment_by, overall=False).withColumns(
        {"p_value": when(~too_small(), col("p_value")), "has_caveat": lit(False)}
    )
    return apply_rules(scorecards, SEGMENT_KEYS)


def rice_score(
    reach: Column, impact: Column, confidence: Column, effort: Column
) -> Column:
    """Compute ``reach * impact * confidence / effort``. An effort of 0 or less fails the job.

    Rounding to six decimals first removes floating-point error, so that ties round half up.
    """
    score = F.round(F.round(reach * impact * confidence / effort, 6), 1)
    return when(effort <= 0, raise_error("effort must be above zero")).otherwise(score)


def _score_and_rank_ideas(ideas: DataFrame) -> DataFrame:
    """Score and rank ideas with a non-null reach.

    The unpartitioned window is safe because the backlog is small and manually maintained.
    """
    reach = col("reach")
    score = rice_score(reach, *map(col, ("impact", "confidence", "effort")))
    score_desc = desc_nulls_last("rice_score")
    rank = F.rank().over(Window.orderBy(score_desc))
    return (
        ideas.withColumn("rice_score", when(reach.isNotNull(), score))
        .withColumn("rice_rank", when(reach.isNotNull(), rank))
        .orderBy(score_desc)
    )


def rice_roadmap(scorecard: DataFrame) -> DataFrame:
    """Rank :data:`INITIATIVES` using reach and confidence from one :func:`build_scorecards` row."""
    experiment_confidence = when(is_significant(), CONFIDENCE_IF_SIGNIFICANT).otherwise(
        CONFIDENCE_OTHERWISE
    )
    initiatives = [
        struct(
            lit(name).alias("initiative"),
            floor(col("stage_counts")[FUNNEL_STAGES.index(stage)] * share).alias(
                "reach"
            ),
            lit(impact).alias("impact"),
            coalesce(lit(confidence), experiment_confidence).alias("confidence"),
            lit(effort).alias("effort"),
            lit("experiment" if confidence is None else "estimate").alias("basis"),
        )
        for name, stage, share, impact, confidence, effort in INITIATIVES
    ]
    ranked = _score_and_rank_ideas(scorecard.select(inline(array(*initiatives))))
    return ranked.withColumn("confidence_basis", col("basis")).drop("basis")


def rice_backlog(users: DataFrame, events: DataFrame, ideas: DataFrame) -> DataFrame:
    """Score and rank a backlog using measured reach, flagging ideas with invalid estimates."""
    is_valid = col("effort") > 0
    for estimate_col in ("reach_share", "impact", "confidence", "effort"):
        is_valid &= F.abs(estimate_col) < float("inf")
    all_users_audience = {
        "event_name": lit(None).cast("string"),
        "audience": count_rows(),
    }
    audiences = count_users_by_event(events, ideas.select("reach_event")).unionByName(
        users.agg(*alias_columns(all_users_audience))
    )
    reach = floor(coalesce("audience", lit(0)) * col("reach_share"))
    status = when(is_valid, "ok").otherwise("invalid")
    join_condition = col("reach_event").eqNullSafe(col("event_name"))
    return (
        ideas.join(audiences, join_condition, "left")
        .withColumns({"status": status, "reach": when(is_valid, reach)})
        .transform(_score_and_rank_ideas)
        .select("idea_id", "title", "status", "reach", "rice_score", "rice_rank")
    )
