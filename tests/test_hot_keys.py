"""Tests for the skew-handling operators that keep a hot key from overloading a single task."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, nullif, when

from tests.builders import (
    parse_timestamp,
    collect_column,
    make_event,
    make_events_df,
    make_df,
)
from tests.comparison import assert_same_rows, count_scanned_rows
from waymark.operators import ordering, skew
from waymark.operators.percentiles import exact_percentiles
from waymark.operators.periods import (
    MAX_PERIODS,
    with_sorted_event_date,
    touched_periods,
)
from waymark.operators.running import with_range_slices, with_running_sums
from waymark.sources.key_filter import (
    probably_among,
    find_duplicate_hashes,
    split_duplicate_candidates,
)
from waymark.sources.scratch import materialize


@pytest.mark.parametrize("reverse", [False, True])
def test_preceding_values_propagate_across_slices_but_not_keys(spark, reverse):
    rng = random.Random(5)
    events = [
        make_event(
            rng.choice(["a", *["hot"] * 12, "z", None]),
            rng.choice([None] * 150 + ["x", "y"]),
            rng.choice(["2025-01-01", "2025-01-02"]),
        )
        for _ in range(900)
    ]
    expected, latest_by_user = [], {}
    for row in sorted(
        events, key=lambda row: (row["event_ts"], row["ingest_seq"]), reverse=reverse
    ):
        prev_name, prev_seq = latest_by_user.get(row["user_id"], (None, None))
        expected.append((row["ingest_seq"], prev_name, prev_seq))
        latest_by_user[row["user_id"]] = (
            row["event_name"] or prev_name,
            row["ingest_seq"],
        )
    values = {"sparse": col("event_name"), "dense": col("ingest_seq")}
    result = ordering.with_preceding_values(
        make_events_df(spark, events), ["user_id"], values, reverse
    )
    assert_same_rows(result.select("ingest_seq", *values).collect(), expected)


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark, monkeypatch):
    materialized = []

    def spy_materialize(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(ordering, "materialize", spy_materialize)
    events_df = make_events_df(spark, [make_event("hot") for _ in range(4000)])
    ordering.with_preceding_values(
        events_df, ["user_id"], {"before": col("event_name")}
    )
    assert max(Counter(collect_column(materialized[0], "slice")).values()) < 4000 / 5


def test_unskewed_users_are_not_sliced(spark, monkeypatch):
    monkeypatch.setattr(ordering, "materialize", pytest.fail)
    events_df = make_events_df(spark, [make_event(str(i % 50)) for i in range(100)])
    result = ordering.with_preceding_values(
        events_df, ["user_id"], {"before": col("event_name")}
    )
    assert result.filter("before IS NULL").count() == 50


def test_running_sums_accumulate_across_hot_key_slices(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    rows = [
        (key, i, i % 7)
        for key, n in [("a", 5), ("b", 900), ("c", 40)]
        for i in range(n)
    ]
    sliced_df = with_range_slices(
        make_df(session, "key string, i int, x int", rows), "key", "i"
    )
    results = sorted(with_running_sums(sliced_df, "key", "i", total=col("x")).collect())
    assert len({row.slice for row in results if row.key == "b"}) >= 6
    for key in "abc":
        key_rows = [row for row in results if row.key == key]
        assert [row.total for row in key_rows] == list(
            accumulate(row.x for row in key_rows)
        )


@pytest.mark.parametrize(
    ("n_words", "most"), [(1, 100_000), (256, 2000), (1 << 21, 1002)]
)
def test_key_filter_has_no_false_negatives_at_any_size(spark, n_words, most):
    df = spark.range(100_000).select(nullif("id", lit(7)).alias("key"))
    lookup_df = df.filter("key % 100 = 0 OR key IS NULL")
    matches = set(probably_among(df, lookup_df, ["key"], n_words).collect())
    assert set(lookup_df.collect()) <= matches and len(matches) <= most


@pytest.mark.parametrize(("n_words", "most"), [(1, 10_000), (1 << 21, 204)])
def test_duplicate_filter_has_no_false_negatives_at_any_size(spark, n_words, most):
    keys = [None, None, *range(100), *range(8000)]
    df = make_df(
        spark, "key bigint, place int", [(key, i) for i, key in enumerate(keys)]
    )
    splits = split_duplicate_candidates(
        df, "key", find_duplicate_hashes(df, "key"), n_words
    )
    unique, candidates = (collect_column(split_df, "place") for split_df in splits)
    assert sorted(unique + candidates) == list(range(len(keys)))
    assert set(range(202)) <= set(candidates) and len(candidates) <= most


def test_only_skewed_users_are_salted(spark):
    events = [make_event("hot") for _ in range(100)] + [
        make_event(str(i)) for i in range(200)
    ]
    assert skew.salts_for_busy_users(make_events_df(spark, events)) == {"hot": 3}


@pytest.mark.parametrize("salts", [{}, {"hot": 5}, {"early": 2, "hot": 5, "silent": 3}])
def test_salting_does_not_change_next_event_times(spark, monkeypatch, salts):
    monkeypatch.setattr(ordering, "salts_for_busy_users", lambda events: salts)
    events = [
        make_event("hot", ("even", "odd")[day % 2], f"2025-01-{day:02}")
        for day in range(1, 29)
    ]
    events += [
        make_event("early", "even", "2025-01-02"),
        make_event("early", "odd", "2025-01-21"),
    ]
    anchors = [
        (user_id, parse_timestamp("2025-01-09"))
        for user_id in ("hot", "early", "silent")
    ]
    result = ordering.with_next_event_times(
        make_df(spark, "user_id string, since timestamp_ntz", anchors),
        make_events_df(spark, events),
        "since",
        {"first": "even", "second": "odd"},
    )
    assert sorted(result.drop("since").collect()) == [
        ("early", None, None),
        ("hot", parse_timestamp("2025-01-10"), parse_timestamp("2025-01-11")),
        ("silent", None, None),
    ]


def test_detects_heavy_hitters_among_low_volume_users(spark):
    row_id = col("id")
    user_id = (
        when(row_id % 3 == 0, "bot")
        .when(row_id % 500 == 1, "busy")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(0, 300_000, numPartitions=7).select(user_id.alias("user_id"))
    heavy_users = (
        skew.find_heavy_users(df, 0.001)
        .select("user_id", "estimated_rows", "total_rows")
        .collect()
    )
    assert_same_rows(heavy_users, [("bot", 100_000, 300_000), ("busy", 400, 300_000)])


@pytest.mark.parametrize("bucket_widths", [(), (1,), (7,), (10_000,), (3, 4, 5)])
def test_exact_percentiles_match_numpy(spark, bucket_widths):
    rng = random.Random(2)
    samples = {
        "spread": [rng.randrange(-500, 500) for _ in range(301)],
        "lumpy": [3] * 100 + [900, 901],
        "apart": [-1000, 1000],
        None: [5],
    }
    rows = [
        (name, value, n)
        for name, values in samples.items()
        for value, n in Counter(values).items()
    ]
    histogram_df = make_df(
        spark, "name string, value bigint, n bigint", [*rows, ("apart", None, 9)]
    )
    quantiles = {"lowest": 0.0, "median": 0.5, "high": 0.99, "highest": 1.0}
    expected = [
        (name, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in samples.items()
    ]
    result = exact_percentiles(
        histogram_df, ["name"], "value", "n", quantiles, bucket_widths
    )
    assert_same_rows(result.collect(), expected)


def test_touched_periods_are_capped_and_cover_all_events(spark):
    days = [date(2021, 1, 1) + timedelta(days=i * i) for i in range(50)]
    events_df = make_events_df(
        spark, [make_event("a", moment=f"{day} 23:59:59") for day in days]
    )
    periods = touched_periods(events_df)
    assert len(periods.runs) == MAX_PERIODS
    assert with_sorted_event_date(events_df).filter(periods.contain()).count() == 50


@pytest.mark.parametrize(("margin", "last_day"), [(59, 1), (60, 2)])
def test_margin_extends_period_past_midnight(spark, margin, last_day):
    events_df = make_events_df(spark, [make_event("a", moment="2025-01-01 23:59")])
    assert touched_periods(events_df, margin).runs == (
        (date(2025, 1, 1), date(2025, 1, last_day)),
    )


def test_period_filter_enables_data_skipping(spark, tmp_path):
    event_ts = expr("timestamp_ntz'2025-01-01' + make_dt_interval(id % 200)")
    history_df = spark.range(0, 400_000, numPartitions=1).select(
        event_ts.alias("event_ts")
    )
    with_sorted_event_date(history_df).write.parquet(str(tmp_path / "history"))
    periods = touched_periods(
        make_events_df(spark, [make_event("a", moment="2025-02-02")])
    )
    filtered_df = spark.read.parquet(str(tmp_path / "history")).filter(
        periods.contain()
    )
    assert len(filtered_df.collect()) == 2000
    assert count_scanned_rows(filtered_df) <= 40_000
