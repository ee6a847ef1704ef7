"""Tests for cleaning raw events and reporting rejected rows."""

import pytest

from tests.builders import (
    collect_column,
    make_event,
    make_events_df,
    user,
    make_users_df,
)
from tests.comparison import assert_same_rows
from waymark.operators.cleaning import clean_events, rejected_events
from waymark.operators.quality import quality_report
from waymark.sources import tables


def test_deduplication_keeps_first_ingested_event_regardless_of_row_order(spark):
    first = make_event("a", "signup", event_id="x")
    duplicate = make_event("a", "app_opened", event_id="x")
    raw_df = make_events_df(
        spark, [duplicate, first, make_event("a", "output_saved", event_id="X")]
    )
    assert collect_column(clean_events(raw_df), "event_name") == [
        "output_saved",
        "signup",
    ]


def test_null_and_empty_event_ids_are_deduplicated_separately(spark):
    raw_df = make_events_df(
        spark, [make_event("a", event_id=value) for value in (None, None, "", "")]
    )
    assert collect_column(clean_events(raw_df), "event_id", "ingest_seq") == [None, ""]


def test_drops_events_with_null_user_id(spark):
    raw_df = make_events_df(spark, [make_event("a"), make_event(None), make_event("")])
    assert collect_column(clean_events(raw_df), "user_id") == ["", "a"]


def test_valid_time_range_includes_start_and_excludes_end(spark):
    timestamps = {
        "too early": "2019-12-31 23:59:59.999999",
        "first": "2020-01-01",
        "last": "2029-12-31 23:59:59.999999",
        "too late": "2030-01-01",
        "placeholder": "2099-01-01",
        "missing": None,
    }
    raw_df = make_events_df(
        spark, [make_event(name, moment=ts) for name, ts in timestamps.items()]
    )
    assert collect_column(clean_events(raw_df), "user_id") == ["first", "last"]


@pytest.mark.parametrize(
    ("damage", "reason"),
    [
        ({"user_id": None}, "missing_user_id"),
        ({"user_id": "a", "moment": None}, "missing_time"),
        ({"user_id": "a", "moment": "2099-01-01"}, "invalid_time"),
    ],
)
def test_valid_duplicate_is_rejected_when_first_event_is_invalid(spark, damage, reason):
    raw_df = make_events_df(
        spark, [make_event(**damage, event_id="x"), make_event("a", event_id="x")]
    )
    assert clean_events(raw_df).isEmpty()
    rejections = rejected_events(raw_df).select("reason", "lost_sound_copy").collect()
    assert_same_rows(rejections, [(reason, False), ("duplicate", True)])


def test_cleaning_is_idempotent(spark, awkward_dir):
    clean_df = clean_events(tables.EVENTS.read(spark, awkward_dir))
    assert_same_rows(clean_events(clean_df).collect(), clean_df.collect())


def test_union_of_clean_and_rejected_rows_equals_raw_table(spark, awkward_dir):
    raw_df = tables.EVENTS.read(spark, awkward_dir)
    combined_df = clean_events(raw_df).union(
        rejected_events(raw_df).select(*raw_df.columns)
    )
    assert_same_rows(combined_df.collect(), raw_df.collect())


def test_raw_row_can_fail_multiple_quality_rules(spark):
    raw_events = [make_event("a", moment="1970-01-01", event_id="x") for _ in range(2)]
    raw_events.append(make_event(None, moment=None))
    report = quality_report(
        make_users_df(spark, [user("a")]), make_events_df(spark, raw_events)
    )
    assert tuple(report.first()) == (3, 1, 33.333, 1, 33.333, 2, 66.667, 2, 66.667)
