"""One job from the raw tables to all stored reports, which resumes where it was stopped."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waymark.functions.columns import count_rows
from waymark.operators import cleaning, features, quality
from waymark.operators.grouping import stack
from waymark.plans.etl import clean_events_writer, daily_activity_writer
from waymark.reports import (
    decisions,
    economics,
    engagement,
    experiments,
    funnels,
    kpis,
    retention,
    segments,
)
from waymark.session import map_concurrently, sortable_splits
from waymark.sources import files, tables
from waymark.sources.scratch import create_scratch_folder

Report = Callable[[SparkSession, str], DataFrame]

STORED_REPORTS = (
    segments.rule_segments,
    funnels.funnel,
    retention.retention_curve,
    retention.behavioural_cohorts,
    engagement.north_star,
    kpis.kpi_summary,
    experiments.ab_test,
    experiments.ab_by_segment,
    economics.ai_feature_report,
    economics.business_impact,
    decisions.recommendations,
    decisions.rice_roadmap,
)


def ensure_processed_tables(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, bool]:
    """Build the processed tables that ``output_dir`` lacks. Returns whether each one was built."""
    users = tables.USERS.read(spark, data_dir)
    raw = tables.EVENTS.read(spark, data_dir)
    _build_missing_outputs(
        spark,
        output_dir,
        {tables.LAST_ARRIVAL.name: lambda: cleaning.last_arrival(raw)},
    )
    writer = clean_events_writer(cleaning.clean_events(raw))
    with sortable_splits(spark):
        cleaned = files.write_once(
            spark, tables.CLEAN_EVENTS.path(output_dir), writer.parquet
        )
    events = tables.CLEAN_EVENTS.read(spark, output_dir)
    derived = {
        tables.DAILY_ACTIVITY.name: lambda: features.user_daily_activity(events),
        tables.USER_FEATURES.name: lambda: features.user_features(users, events),
    }
    return {
        tables.CLEAN_EVENTS.name: cleaned,
        **_build_missing_outputs(spark, output_dir, derived),
    }


def _build_missing_outputs(
    spark: SparkSession, output_dir: str, outputs: dict[str, Callable[[], DataFrame]]
) -> dict[str, bool]:
    def write(name: str, path: str) -> None:
        rows = outputs[name]()
        writer = (
            daily_activity_writer(rows)
            if name == tables.DAILY_ACTIVITY.name
            else rows.write
        )
        writer.parquet(path)

    def build(name: str) -> bool:
        return files.write_once(
            spark, tables.table_path(output_dir, name), partial(write, name)
        )

    return dict(zip(outputs, map_concurrently(spark, build, outputs), strict=True))


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """A table or report that :func:`refresh` stored."""
    if name == tables.CLEAN_EVENTS.name:
        return tables.CLEAN_EVENTS.read(spark, output_dir).drop(tables.EVENT_MONTH)
    return spark.read.parquet(tables.table_path(output_dir, name))


def refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    reports: Sequence[Report] = STORED_REPORTS,
) -> DataFrame:
    """Build every processed table and report that ``output_dir`` does not hold yet.

    An output gets its name only once it is complete, so running the job again after a failure
    finishes the work. New raw data needs a new folder. Returns each output's row count and
    whether it was reused.
    """
    built = ensure_processed_tables(spark, data_dir, output_dir)
    users = tables.USERS.read(spark, data_dir)
    raw = tables.EVENTS.read(spark, data_dir)
    outputs = {
        report.__name__: partial(report, spark, output_dir) for report in reports
    }
    outputs["quality_report"] = partial(quality.quality_report, users, raw)
    built |= _build_missing_outputs(spark, output_dir, outputs)

    def summary(name: str) -> DataFrame:
        return read_output(spark, output_dir, name).agg(
            lit(name).alias("output_name"),
            count_rows().alias("n_rows"),
            lit(not built[name]).alias("reused"),
        )

    return stack(*map_concurrently(spark, summary, built))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """A restart drill: refresh into a new folder, stop after the processed tables, and resume."""
    output_dir = create_scratch_folder(spark, "refresh")
    ensure_processed_tables(spark, data_dir, output_dir)
    return refresh(spark, data_dir, output_dir)
