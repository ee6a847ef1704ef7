"""Session summaries, visit sessionization and user path analysis."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, struct, when

from waymark.definitions import ARMS, OUTPUT_SAVED, QUERY_SUBMITTED
from waymark.functions.columns import count_rows, is_event, is_true
from waymark.functions.ratios import percent
from waymark.functions.times import interval_seconds, seconds_between, time_bucket
from waymark.operators.assistant import SESSION_KEYS
from waymark.operators.ordering import EVENT_ORDER, with_preceding_values
from waymark.operators.skew import broadcast_if_small

VISIT_GAP_SECONDS = 30 * 60


def session_summary(events: DataFrame) -> DataFrame:
    """Return the duration, first and last events and assistant usage per user and session ID."""
    sortable_event = struct(*EVENT_ORDER, "event_name")
    return (
        events.where(col("session_id").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min(sortable_event).alias("first"),
            F.max(sortable_event).alias("last"),
            count_rows().alias("n_events"),
            count_if(is_event(QUERY_SUBMITTED)).alias("ai_queries"),
            (count_if(is_event(OUTPUT_SAVED)) > 0).alias("saved_output"),
        )
        .select(
            *SESSION_KEYS,
            col("first.event_ts").alias("started_at"),
            col("last.event_ts").alias("ended_at"),
            seconds_between("first.event_ts", "last.event_ts").alias(
                "duration_seconds"
            ),
            col("first.event_name").alias("first_event"),
            col("last.event_name").alias("last_event"),
            "n_events",
            "ai_queries",
            "saved_output",
        )
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Count event transitions within sessions; a null ``to_event`` marks the end of a session."""
    is_valid = col("session_id").isNotNull() & col("event_name").isNotNull()
    steps = events.where(is_valid).select(*SESSION_KEYS, *EVENT_ORDER, "event_name")
    total_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_event"))
    return (
        with_preceding_values(
            steps, SESSION_KEYS, {"to_event": col("event_name")}, reverse=True
        )
        .groupBy(col("event_name").alias("from_event"), "to_event")
        .agg(
            count_rows().alias("n_transitions"),
            count_distinct("user_id").alias("n_users"),
        )
        .withColumn("share_pct", percent("n_transitions", total_outgoing))
    )


def journey_success_chance(
    users: DataFrame,
    events: DataFrame,
    tracking_plan: DataFrame,
    goal: str = OUTPUT_SAVED,
) -> DataFrame:
    """Estimate the probability of reaching ``goal`` per arm and event using a Markov chain.

    A user's journey consists of their tracking plan events up to the first goal event. Spark counts
    the transitions, leaving one linear system per arm whose size is bounded by the tracking plan.
    """
    planned_events = events.join(
        broadcast_if_small(tracking_plan), "event_name", "left_semi"
    ).select("user_id", *EVENT_ORDER, "event_name")
    preceding_exprs = {
        "came_from": col("event_name"),
        "past_goal": when(is_event(goal), True),
    }
    assignments = users.where(col("experiment_group").isin(*ARMS)).select(
        "user_id", "experiment_group"
    )
    transition_counts = (
        with_preceding_values(planned_events, ["user_id"], preceding_exprs)
        .where(col("past_goal").isNull())
        .groupBy("user_id", "came_from", "event_name")
        .count()
        .join(assignments, "user_id")
        .groupBy("experiment_group", "came_from", "event_name")
        .agg(F.sum("count").alias("n"))
    )

    def solve_absorption(arm_pdf: pd.DataFrame) -> pd.DataFrame:
        # Each event occurrence has one outgoing transition: to another event, the goal, or drop-off.
        state_counts = (
            arm_pdf.groupby("event_name")["n"].sum().drop(goal, errors="ignore")
        )
        states = list(state_counts.index)
        state_index = {name: i for i, name in enumerate([*states, goal])}
        transition_matrix = np.zeros((len(states), len(state_index)))
        for row in arm_pdf.dropna(subset="came_from").itertuples():
            transition_matrix[
                state_index[row.came_from], state_index[row.event_name]
            ] = (row.n / state_counts[row.came_from])
        transient_matrix = transition_matrix[:, :-1]
        goal_probs = transition_matrix[:, -1]
        can_reach_goal = goal_probs > 0
        for _ in states:
            can_reach_goal |= transient_matrix @ can_reach_goal > 0
        absorption_probs = np.linalg.solve(
            np.eye(len(states)) - transient_matrix, goal_probs
        ).clip(0, 1)
        return pd.DataFrame(
            {
                "experiment_group": arm_pdf["experiment_group"].iloc[0],
                "event_name": state_counts.index,
                "n_steps": state_counts.to_numpy(),
                "success_chance": np.where(can_reach_goal, absorption_probs, 0.0),
            }
        )

    return transition_counts.groupBy("experiment_group").applyInPandas(
        solve_absorption,
        "experiment_group string, event_name string, n_steps bigint, success_chance double",
    )


def activity_spans(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Aggregate each user's events into one span per time bucket of ``gap_seconds``.

    No gap within a bucket is long enough to end a visit, and the number of buckets per user is
    bounded (48 per day at the default gap) regardless of event volume.
    """
    return (
        events.groupBy("user_id", time_bucket("event_ts", gap_seconds).alias("slot"))
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            count_rows().alias("n_events"),
            count_if(is_event(QUERY_SUBMITTED)).alias("ai_queries"),
        )
        .drop("slot")
    )


def with_visit_start(
    spans: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Add the ``visit_start`` of each span. Spans at most ``gap_seconds`` apart share a visit."""
    window = Window.partitionBy("user_id").orderBy("started_at")
    last_activity = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = is_true(
        col("started_at") <= last_activity + interval_seconds(gap_seconds)
    )
    marked_spans = spans.withColumn(
        "visit_start", when(~is_same_visit, col("started_at"))
    )
    return marked_spans.withColumn("visit_start", F.max("visit_start").over(window))


def visits(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps longer than ``gap_seconds``."""
    return (
        with_visit_start(activity_spans(events, gap_seconds), gap_seconds)
        .groupBy("user_id", col("visit_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("n_events").alias("n_events"),
            F.sum("ai_queries").alias("ai_queries"),
        )
    )
