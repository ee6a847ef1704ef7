"""Tests for reports filtered by user device."""

from datetime import date

import pytest

from tests.builders import collect_column, make_event, user, write_raw_tables
from waymark.cli import main
from waymark.plans.etl import etl_processed_tables
from waymark.plans.scoped import scoped_reports
from waymark.reports import engagement, experiments, processed, retention
from waymark.reports.inputs import Scope


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory) -> str:
    users = [
        user("ann", device="mobile", experiment_group="control"),
        user("bob", device="mobile", experiment_group="treatment"),
        user("cat", device="desktop", experiment_group="control"),
        user("dan", device="Mobile", experiment_group="treatment"),
    ]
    events = [
        # The first occurrence is out of scope, but its in-scope duplicate must still be dropped.
        make_event("cat", "onboarding_completed", event_id="shared"),
        make_event("ann", "onboarding_completed", event_id="shared"),
        make_event("bob", "onboarding_completed"),
        *[
            make_event(user_id, "ai_response_received", "2025-01-02")
            for user_id in ("bob", "cat", "stranger")
        ],
        *[make_event("cat", session_id=str(i)) for i in range(9)],
    ]
    return write_raw_tables(
        tmp_path_factory.mktemp("raw"), app_users=users, app_events=events
    )


@pytest.fixture(scope="module", params=["raw", "processed"])
def mobile(request, spark, raw_dir, tmp_path_factory) -> Scope:
    if request.param == "raw":
        return Scope(raw_dir, ["mobile"])
    processed_dir = str(tmp_path_factory.mktemp("processed"))
    etl_processed_tables(spark, raw_dir, processed_dir)
    return Scope(processed_dir, ["mobile"])


def test_north_star_counts_only_scoped_users(spark, mobile):
    [week] = engagement.north_star(spark, mobile).collect()
    assert (week.week_start, week.north_star_wau) == (date(2024, 12, 30), 1)


def test_retention_counts_only_scoped_users(spark, mobile):
    assert retention.retention_curve(spark, mobile, [1]).collect() == [(1, 1, 50.0)]


def test_experiment_is_scoped_after_deduplication(spark, mobile):
    assert experiments.ab_test(spark, mobile).first()[:4] == (1, 1, 0.0, 100.0)


def test_rejects_empty_device_list(spark, raw_dir):
    with pytest.raises(ValueError, match="at least one device"):
        scoped_reports(spark, raw_dir, devices=[])


def test_cli_filters_report_by_device(spark, raw_dir, tmp_path):
    output_dir = str(tmp_path / "features")
    assert (
        main(
            [
                "report",
                "user_features",
                raw_dir,
                "--devices",
                "desktop",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_column(spark.read.parquet(output_dir), "user_id") == ["cat"]
