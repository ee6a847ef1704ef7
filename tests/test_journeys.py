"""Tests for sessions, assistant turns and the Markov chain model of user journeys."""

from collections import Counter, defaultdict

import pytest

from tests.builders import make_event, make_events_df, make_df, user, make_users_df
from tests.comparison import assert_same_rows, sql_rows
from waymark.operators import assistant, journeys
from waymark.reports import sql_fragments as sql
from waymark.reports.engagement import journey_success_chance
from waymark.sources import schemas


def test_success_probabilities_match_value_iteration_over_full_journeys(
    spark, awkward_dir
):
    paths = sql_rows(
        awkward_dir,
        f"""WITH {sql.CLEAN_EVENTS_CTE}
        SELECT u.experiment_group, list(event_name ORDER BY event_ts, ingest_seq)
        FROM clean JOIN event_kinds USING (event_name) JOIN app_users u USING (user_id)
        WHERE u.experiment_group IN ('control', 'treatment')
        GROUP BY user_id, u.experiment_group""",
    )
    transitions = defaultdict(Counter)
    for arm, path in paths:
        for event, next_event in zip(path, [*path[1:], None], strict=True):
            if event == "output_saved":
                break
            transitions[arm, event][next_event] += 1
    success_prob = defaultdict(
        float, {(arm, "output_saved"): 1.0 for arm in ("control", "treatment")}
    )
    for _ in range(2000):
        for (arm, event), counts in transitions.items():
            success_prob[arm, event] = (
                sum(n * success_prob[arm, target] for target, n in counts.items())
                / counts.total()
            )
    expected = [
        (*state, counts.total(), success_prob[state])
        for state, counts in transitions.items()
    ]
    assert_same_rows(journey_success_chance(spark, awkward_dir).collect(), expected)


def test_unreachable_goal_has_zero_probability_and_immediate_goal_has_no_transitions(
    spark,
):
    paths = {
        "a": ["start", "output_saved", "stuck"],
        "b": ["start", "stuck", "stuck"],
        "c": ["output_saved"],
    }
    arms = {"a": "control", "b": "control", "c": "treatment"}
    result = journeys.journey_success_chance(
        make_users_df(
            spark, [user(name, experiment_group=arm) for name, arm in arms.items()]
        ),
        make_events_df(
            spark,
            [make_event(name, step) for name, path in paths.items() for step in path],
        ),
        make_df(
            spark, schemas.EVENT_KINDS, [(name, "area", None) for name in paths["a"]]
        ),
    )
    assert sorted(result.collect()) == [
        ("control", "start", 2, 0.5),
        ("control", "stuck", 2, 0.0),
    ]


def test_turn_ends_at_next_query(spark):
    event_names = [
        "ai_response_received",
        "ai_query_submitted",
        "ai_query_submitted",
        "ai_response_rated",
        "ai_response_received",
        "ai_response_received",
        "output_saved",
    ]
    events = [
        make_event("a", name, f"2025-01-01 10:00:0{second}")
        for second, name in enumerate(event_names)
    ]
    turns_df = assistant.ai_turns(make_events_df(spark, events)).orderBy("query_ts")
    assert turns_df.select(
        "response_seq", "wait_seconds", "rated", "saved"
    ).collect() == [
        (None, None, False, False),
        (events[4]["ingest_seq"], 2.0, False, True),
    ]


@pytest.mark.parametrize(
    ("response", "answered"),
    [
        ("10:00:29.999999", False),
        ("10:00:30", True),
        ("10:01:30", True),
        ("10:01:30.000001", False),
    ],
)
def test_response_window_is_zero_to_sixty_seconds_inclusive(spark, response, answered):
    query = make_event("a", "ai_query_submitted", "2025-01-01 10:00:30")
    events_df = make_events_df(
        spark,
        [query, make_event("a", "ai_response_received", f"2025-01-01 {response}")],
    )
    queries_df = assistant.select_ai_queries(events_df)
    responses_df = assistant.select_ai_responses(events_df)
    for salts in ({}, {"a": 4}):
        [result] = assistant.with_answered(queries_df, responses_df, salts).collect()
        assert result.answered == answered
