"""Exporting reports as JSON records that an API or a dashboard can load without recomputing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from waymark.functions.columns import total
from waymark.operators.grouping import stack
from waymark.plans.refresh import Report, ensure_processed_tables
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
from waymark.reports.inputs import Inputs
from waymark.session import map_concurrently
from waymark.sources import files
from waymark.sources.scratch import materialize, create_scratch_folder, temporary_folder

SERVED_REPORTS = (
    segments.segment_counts,
    kpis.kpi_summary,
    engagement.north_star,
    funnels.funnel,
    retention.retention_curve,
    retention.cohort_retention,
    retention.behavioural_cohorts,
    experiments.ab_test,
    economics.ai_feature_report,
    economics.business_impact,
    decisions.recommendations,
    decisions.rice_roadmap,
)


def _finite_or_null(name: str) -> Column:
    return when(F.abs(name) < float("inf"), col(name))


def export_json(report: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row, in place of an earlier export, and check it by reading back.

    JSON has no NaN or infinity, so those are written as null. Returns one row: ``n_records``
    read back, and ``n_different`` rows that are only in the report or only in the files.
    """
    spark = report.sparkSession
    doubles = [name for name, kind in report.dtypes if kind in ("double", "float")]
    records = materialize(
        report.withColumns({name: _finite_or_null(name) for name in doubles})
    )
    files.replace(spark, path, records.write.option("ignoreNullFields", False), "json")
    read_back = (
        spark.read.schema(records.schema).json(path).withColumn("in_files", lit(True))
    )
    in_files = col("in_files")
    return (
        stack(records.withColumn("in_files", lit(False)), read_back)
        .groupBy(*records.columns)
        .agg(count_if(in_files).alias("read"), count_if(~in_files).alias("written"))
        .agg(
            total("read").alias("n_records"),
            total(F.abs(col("read") - col("written"))).alias("n_different"),
        )
    )


def report_json_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports: Sequence[Report] = SERVED_REPORTS,
) -> DataFrame:
    """Export each served report to a folder of its name. Raw tables are processed once, first."""
    if not Inputs(spark, data_dir).store:
        with temporary_folder(spark, "processed") as processed_dir:
            ensure_processed_tables(spark, data_dir, processed_dir)
            return report_json_export(spark, processed_dir, output_dir, reports)
    output_dir = output_dir or create_scratch_folder(spark, "export")

    def export(report: Report) -> DataFrame:
        check = export_json(report(spark, data_dir), f"{output_dir}/{report.__name__}")
        return check.select(lit(report.__name__).alias("report_name"), "*")

    return stack(*map_concurrently(spark, export, reports))
