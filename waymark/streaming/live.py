"""Entry point for running a streaming job by name against a source folder."""

from pyspark.sql import DataFrame, SparkSession

from waymark.sources import schemas, tables
from waymark.streaming import ingest, metrics, revisable
from waymark.streaming.runtime import read_file_stream

JOBS = {
    "csv_ingest": ingest.CsvIngest,
    "clean_events": ingest.CleanEvents,
    "daily_activity": metrics.DailyActivity,
    "north_star": metrics.NorthStar,
    "ai_spend": metrics.AiSpend,
    "sessions": revisable.Visits,
    "unanswered_queries": revisable.UnansweredQueries,
}
JOBS_WITH_USERS = {
    "quality_monitor": ingest.QualityMonitor,
    "user_features": metrics.UserFeatures,
    "ab_monitor": metrics.ExperimentMonitor,
}


def run_stream(
    spark: SparkSession,
    name: str,
    source_dir: str,
    output_dir: str,
    users_dir: str | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run a streaming job on the files that land in a folder, and return its table.

    csv_ingest reads CSV exports; clean_events and quality_monitor read Parquet files of raw
    events; every other job reads the clean_events folder inside the clean_events job's output.
    With a trigger interval such as "1 minute", the job runs until stopped; otherwise it processes
    all available data and exits. The number of state partitions cannot change after the first run.
    """
    if name in JOBS:
        job = JOBS[name](spark, output_dir)
    elif name not in JOBS_WITH_USERS:
        raise ValueError(
            f"unknown job {name!r}; choose from {sorted(JOBS | JOBS_WITH_USERS)}"
        )
    elif users_dir is None:
        raise ValueError(f"{name} needs the folder that holds {tables.USERS.name}")
    else:
        job = JOBS_WITH_USERS[name](
            spark, output_dir, tables.USERS.read(spark, users_dir)
        )
    if isinstance(job, ingest.CsvIngest):
        stream = ingest.read_csv_export_stream(spark, source_dir)
    else:
        stream = read_file_stream(spark, source_dir, schemas.EVENTS)
    job.start(stream, every, state_partitions).awaitTermination()
    return job.read()
