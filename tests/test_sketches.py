"""Tests comparing sketch-based estimates with exact results."""

import math

import pytest

from tests.builders import make_event, make_events_df
from tests.comparison import sql_rows
from waymark.operators import sketches
from waymark.reports import sql_fragments as sql
from waymark.reports.engagement import approx_active_users
from waymark.reports.funnels import approx_time_to_stage


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_active_user_estimates_are_within_tolerance(spark, data_dir):
    exact = sql_rows(
        data_dir,
        f"""WITH {sql.CLEAN_EVENTS_CTE}, periods AS (
            SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
                unnest([event_ts, date_trunc('week', event_ts), date_trunc('month', event_ts),
                    (SELECT min(event_ts) FROM clean)])::DATE AS period_start
            FROM clean
        )
        SELECT grain, period_start, count(DISTINCT user_id),
            count(DISTINCT user_id) FILTER (event_name = 'ai_response_received')
        FROM periods GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:] for row in approx_active_users(spark, data_dir).collect()
    }
    assert estimates == {row[:2]: approx_estimate(row[2:]) for row in exact}


def test_counts_empty_user_id_and_zero_ai_users_without_responses(spark):
    daily_sketches = sketches.daily_user_sketches(
        make_events_df(spark, [make_event("")])
    )
    assert {
        row[2:] for row in sketches.active_users_from_sketches(daily_sketches).collect()
    } == {(1, 0)}


def test_time_to_stage_percentiles_are_within_rank_error(spark, data_dir):
    exact = sql_rows(
        data_dir,
        f"""WITH {sql.CLEAN_EVENTS_CTE}, {sql.STAGES}, waits AS (
            SELECT u.experiment_group AS arm, stage,
                min(epoch_us(event_ts) - epoch_us(signup_date::TIMESTAMP)) / 3600000000 AS hours
            FROM clean JOIN app_users u USING (user_id) JOIN stages ON stage = event_name
            WHERE stage_order > 1 AND arm IN ('control', 'treatment') GROUP BY user_id, arm, stage
        )
        SELECT arm, stage, list(hours ORDER BY hours) FROM waits GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:] for row in approx_time_to_stage(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for arm, stage, hours in exact:
        n, *percentiles = estimates[arm, stage]
        assert n == len(hours)
        for p, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((p - 0.005) * n), 1)
            max_rank = math.ceil((p + 0.005) * n)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]
