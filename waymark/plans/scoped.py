"""One job that stores every dashboard analysis for the users of chosen devices."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct
from pyspark.sql.types import NumericType

from waymark.operators.clusters import DEFAULT_CLUSTERS
from waymark.operators.grouping import stack
from waymark.plans.etl import write_tables
from waymark.plans.refresh import Report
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
from waymark.reports.inputs import Inputs, Scope
from waymark.session import map_concurrently
from waymark.sources import files, tables
from waymark.sources.scratch import create_scratch_folder, temporary_folder

log = logging.getLogger(__name__)

# The reports whose cells are returned, with the columns that tell their rows apart.
REPORT_KEYS = {
    segments.segment_counts: ["rule_based_segment"],
    kpis.kpi_summary: [],
    engagement.north_star: ["week_start"],
    funnels.funnel: ["stage_order"],
    funnels.funnel_by_segment: ["segment_col", "segment_value", "stage_order"],
    retention.retention_curve: ["day"],
    retention.cohort_retention: ["cohort_month", "weeks_since_signup"],
    retention.behavioural_cohorts: ["cohort"],
    economics.ai_feature_report: [],
    economics.business_impact: [],
    experiments.ab_test: [],
    experiments.ab_by_segment: ["segment_col", "segment_value"],
    experiments.heterogeneity: ["segment_col"],
    decisions.recommendations: ["rule_name"],
    decisions.rice_roadmap: ["initiative"],
}
CLUSTER_REPORTS = ("segments_report", "segmentation_comparison")
FREE_TEXT = ("note", "message")


def unpivot_report(report: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """A report as one row per cell, so that reports of any shape fit in one table."""

    def cell(column: str) -> Column:
        is_number = isinstance(report.schema[column].dataType, NumericType)
        number, text = (
            (col(column), lit(None)) if is_number else (lit(None), col(column))
        )
        return struct(
            lit(column).alias("column_name"),
            number.cast("double").alias("number_value"),
            text.cast("string").alias("text_value"),
        )

    return report.select(
        lit(name).alias("report_name"),
        concat_ws("|", *[col(key).cast("string") for key in keys]).alias("row_key"),
        inline(array(*map(cell, report.drop(*keys, *FREE_TEXT).columns))),
    )


def scoped_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    devices: Sequence[str] = ("mobile", "tablet"),
) -> DataFrame:
    """Store all dashboard reports for the users of some devices, and return their cells.

    Medians and clusters come from those users alone. The events are cleaned and scoped once for all
    reports, which replace those of an earlier run together. With too few users the two cluster
    reports are left out, with a warning.
    """
    inputs = Inputs(spark, Scope(data_dir, devices))
    output_dir = output_dir or create_scratch_folder(spark, "scoped")
    names = [*CLUSTER_REPORTS, *(report.__name__ for report in REPORT_KEYS)]
    with (
        temporary_folder(spark, "scope") as scope_dir,
        files.replacing(
            spark, output_dir, [tables.file_name(name) for name in names]
        ) as staging,
    ):
        write_tables(inputs.users, inputs.whole_events, inputs.last_arrival, scope_dir)

        def store(name: str, rows: DataFrame) -> None:
            rows.write.parquet(tables.table_path(staging, name))

        def store_report(report: Report) -> None:
            store(report.__name__, report(spark, scope_dir))

        def store_clusters() -> None:
            if inputs.users.limit(DEFAULT_CLUSTERS).count() < DEFAULT_CLUSTERS:
                log.warning(
                    "the scope has too few users for %d clusters", DEFAULT_CLUSTERS
                )
                return
            results = segments.cluster_reports(spark, scope_dir, DEFAULT_CLUSTERS)
            for name, rows in zip(CLUSTER_REPORTS, results, strict=True):
                store(name, rows)

        steps = [
            store_clusters,
            *(partial(store_report, report) for report in REPORT_KEYS),
        ]
        map_concurrently(spark, lambda step: step(), steps)

    def stored_cells(report: Report) -> DataFrame:
        rows = spark.read.parquet(tables.table_path(output_dir, report.__name__))
        return unpivot_report(rows, report.__name__, REPORT_KEYS[report])

    return stack(*map_concurrently(spark, stored_cells, REPORT_KEYS))
