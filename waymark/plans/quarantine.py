"""Batch job that quarantines rejected events for inspection and repair."""

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import cleaning
from waymark.reports import sql_fragments as sql
from waymark.sources import files, tables
from waymark.sources.scratch import create_scratch_folder


def rejected_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the full rows dropped by cleaning and return their IDs and rejection reasons."""
    path = tables.table_path(
        output_dir or create_scratch_folder(spark, "quarantine"), "rejected_events"
    )
    rejected = cleaning.rejected_events(tables.EVENTS.read(spark, data_dir))
    files.replace(spark, path, rejected.write)
    quarantined = spark.read.schema(rejected.schema).parquet(path)
    id_cols = ["ingest_seq", "event_id", "user_id", "event_ts"]
    return quarantined.select(*id_cols, "first_ingest_seq", "reason", "lost_sound_copy")


REJECTED_EVENTS_SQL = f"""
WITH {sql.CLEAN_EVENTS_CTE},
deliveries AS (
    SELECT *, min(ingest_seq) OVER (PARTITION BY event_id) AS first_ingest_seq FROM app_events
)
SELECT ingest_seq, event_id, user_id, event_ts, first_ingest_seq,
    CASE WHEN ingest_seq <> first_ingest_seq THEN 'duplicate'
        WHEN user_id IS NULL THEN 'missing_user_id'
        WHEN event_ts IS NULL THEN 'missing_time' ELSE 'invalid_time' END AS reason,
    coalesce(reason = 'duplicate' AND event_id IS NOT NULL AND user_id IS NOT NULL
        AND year(event_ts) BETWEEN 2020 AND 2029
        AND first_ingest_seq NOT IN (SELECT ingest_seq FROM clean), false) AS lost_sound_copy
FROM deliveries WHERE ingest_seq NOT IN (SELECT ingest_seq FROM clean)
"""
