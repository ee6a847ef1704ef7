"""Tests for the physical plan properties that reports need to scale on a large cluster."""

import re

import pytest

from waymark.catalogue import QUERIES


@pytest.fixture(scope="module")
def plan_of(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)

    def get_physical_plan(name: str) -> str:
        return (
            QUERIES[name](session, sample_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    return get_physical_plan


@pytest.mark.parametrize(
    "name", ["north_star", "ab_test", "funnel", "sql_ab_lift", "custom_funnels"]
)
def test_event_name_filter_is_pushed_down_through_cleaning(plan_of, name):
    assert re.search(r"PushedFilters: \[.*(EqualTo|In)\(event_name", plan_of(name))


def test_event_ids_are_partially_aggregated_before_shuffle(plan_of):
    partial_agg_pattern = (
        r"Exchange hashpartitioning\(event_id.*\n.*HashAggregate.*partial_min"
    )
    assert re.search(partial_agg_pattern, plan_of("clean_events"))


@pytest.mark.parametrize("name", ["kpi_summary", "scoped_kpi", "kpi_cube"])
def test_kpis_are_computed_in_single_pass(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning(event_id") == 1
