"""Date ranges affected by a batch of events, used to prune reads of stored tables.

Spark pushes filters down to Parquet for dates but not for TIMESTAMP_NTZ, so these tables store
date columns and are sorted by them to enable data skipping.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from waymark.functions.times import day_of, interval_seconds

# Above this limit, ranges are merged across the shortest gaps, which only makes filters
# less selective.
MAX_PERIODS = 32


@dataclass(frozen=True)
class DateRanges:
    """Date ranges stored as inclusive ``(start, end)`` pairs."""

    runs: tuple[tuple[date, date], ...]

    def days(self) -> list[date]:
        """Return every date in the ranges."""
        lengths = {first: (last - first).days + 1 for first, last in self.runs}
        return [
            first + timedelta(i)
            for first, length in lengths.items()
            for i in range(length)
        ]

    def overlap(self, start_col: str, end_col: str) -> Column:
        """Return a predicate for rows whose date interval overlaps any of the ranges."""
        start, end = col(start_col), col(end_col)
        conditions = [(end >= first) & (start <= last) for first, last in self.runs]
        return reduce(or_, conditions, lit(False))

    def contain(self, date_col: str = "event_date") -> Column:
        """Return a predicate for rows whose date falls within any of the ranges."""
        return self.overlap(date_col, date_col)


def with_sorted_event_date(df: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """Derive ``event_date`` from ``ts_col`` and sort by it within each partition."""
    return df.withColumn("event_date", day_of(ts_col)).sortWithinPartitions(
        "event_date"
    )


def touched_periods(events: DataFrame, margin_seconds: int = 0) -> DateRanges:
    """Return date ranges covering the clean events plus a margin around each event.

    Clean events span at most about 3,653 days.
    """
    event_ts = col("event_ts")
    margin = interval_seconds(margin_seconds)
    affected_date = explode(
        sequence(day_of(event_ts - margin), day_of(event_ts + margin))
    )
    dates = sorted(row[0] for row in events.select(affected_date).distinct().collect())
    if not dates:
        return DateRanges(())
    gaps = [(prev, curr) for prev, curr in pairwise(dates) if (curr - prev).days > 1]
    longest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_PERIODS - 1]
    bounds = [
        dates[0],
        *(bound for gap in sorted(longest_gaps) for bound in gap),
        dates[-1],
    ]
    return DateRanges(tuple(zip(bounds[::2], bounds[1::2], strict=True)))
