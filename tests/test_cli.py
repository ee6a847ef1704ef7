"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.builders import (
    parse_timestamp,
    collect_column,
    make_event,
    user,
    write_raw_tables,
)
from waymark.catalogue import REPORTS
from waymark.cli import build_parser, main


@pytest.fixture
def raw_dir(spark, tmp_path) -> str:
    return write_raw_tables(
        tmp_path / "raw",
        app_users=[user("ada", device="mobile"), user("bo")],
        app_events=[make_event("ada", "onboarding_completed", "2025-01-03")],
        user_revisions=[
            user("cy", revision_id=1, exported_at=parse_timestamp("2025-02-01"))
        ],
    )


def test_etl_then_parameterized_report(spark, raw_dir, tmp_path, capsys):
    processed_dir = str(tmp_path / "processed")
    report_dir = str(tmp_path / "curve")
    assert main(["etl", raw_dir, processed_dir]) == 0
    assert "user_daily_activity" in capsys.readouterr().out
    assert (
        main(
            [
                "report",
                "retention_curve",
                processed_dir,
                "--days",
                "1",
                "2",
                "--save",
                report_dir,
            ]
        )
        == 0
    )
    assert collect_column(spark.read.parquet(report_dir), "retention_pct", "day") == [
        0,
        50,
    ]


@pytest.mark.parametrize(
    ("command", "shown"), [("merge-events", "ada"), ("merge-users", "cy")]
)
def test_merge_commands_print_merged_rows(raw_dir, tmp_path, capsys, command, shown):
    assert main([command, raw_dir, str(tmp_path / "store")]) == 0
    assert f"|{shown}" in capsys.readouterr().out


def test_user_errors_are_reported_without_stack_trace(raw_dir, tmp_path, capsys):
    error_cases = {
        "app_users is missing": ["report", "funnel", str(tmp_path)],
        "cannot segment by": [
            "report",
            "ab_by_segment",
            raw_dir,
            "--segment-by",
            "browser",
        ],
        "CSV file is missing": [
            "etl-csv",
            f"{tmp_path}/*.csv",
            f"{tmp_path}/*.csv",
            raw_dir,
        ],
        "exists already": ["report", "funnel", raw_dir, "--save", raw_dir],
        "unknown job": ["stream", "typo", raw_dir, raw_dir],
        "needs the folder": ["stream", "ab_monitor", raw_dir, raw_dir],
    }
    for expected_message, arguments in error_cases.items():
        assert main(arguments) == 2
        assert expected_message in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments", [[], ["report"], ["report", "power_by_segment"], ["stream"]]
)
def test_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*arguments, "--help"])
    assert "usage: waymark" in capsys.readouterr().out


def test_readme_lists_every_report():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in REPORTS if f"`{name}`" not in readme] == []
