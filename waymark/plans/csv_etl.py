"""Batch ETL job that builds the three processed tables from CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from waymark.operators.cleaning import deduplicate_by_key
from waymark.operators.grouping import stack
from waymark.plans.etl import write_processed_tables
from waymark.reports.processed import USER_FEATURES_SQL
from waymark.sources import csv_exports, files, schemas, tables
from waymark.sources.scratch import materialize, create_scratch_folder


def write_tables_from_lines(
    user_lines: DataFrame, event_lines: DataFrame, output_dir: str
) -> None:
    """Parse both exports and write the processed tables, overwriting any previous output.

    Malformed lines are written to ``rejected_lines`` with a rejection reason. Users and events
    are deduplicated, keeping the earliest line.
    """
    is_valid = col("status") == csv_exports.OK
    parsed = {
        "users": csv_exports.parse_users(user_lines),
        "events": csv_exports.parse_events(event_lines),
    }
    exports = {
        name: materialize(
            lines.withColumn("line_text", when(~is_valid, col("line_text")))
        )
        for name, lines in parsed.items()
    }
    audit_columns = ["line_id", "file_name", "line_text", col("status").alias("reason")]
    rejected = [
        lines.filter(~is_valid).select(lit(name).alias("export"), *audit_columns)
        for name, lines in exports.items()
    ]
    rejected_path = tables.table_path(output_dir, "rejected_lines")
    files.replace(event_lines.sparkSession, rejected_path, stack(*rejected).write)
    users = deduplicate_by_key(exports["users"].filter(is_valid), "user_id", "line_id")
    raw = exports["events"].filter(is_valid).withColumnRenamed("line_id", "ingest_seq")
    write_processed_tables(
        users.select(*schemas.USER_COLUMNS),
        raw.to(StructType.fromDDL(schemas.EVENTS)),
        output_dir,
    )


def etl_from_csv_files(
    spark: SparkSession, users_path: str, events_path: str, output_dir: str
) -> DataFrame:
    """Write the processed tables from CSV files, directories or globs and return user features."""
    lines = (csv_exports.read_lines(spark, path) for path in (users_path, events_path))
    write_tables_from_lines(*lines, output_dir)
    return tables.USER_FEATURES.read(spark, output_dir)


def csv_events_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event export into typed columns, flagging malformed lines in ``status``."""
    parsed = csv_exports.parse_events(tables.EVENT_LINES.read(spark, data_dir))
    return parsed.select("line_id", "status", *csv_exports.EVENT_COLUMNS)


def _split_sql(table: str, header: Sequence[str]) -> str:
    return f"""
    SELECT line_id, file_name,
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS cells,
        len(cells) = 8 AND array_to_string(cells, '') = line_text || ',' AS sound,
        list_transform(cells, lambda cell: nullif(
            if(cell LIKE '"%', replace(cell[2:-3], '""', '"'), cell[:-2]), ''
        )) AS f
    FROM {table} WHERE line_text NOT IN ('', '{",".join(header)}')"""


CSV_EVENTS_READ_SQL = rf"""
WITH judged AS (
    SELECT line_id,
        CASE WHEN NOT sound THEN 'bad_fields'
            WHEN f[3] IS NULL OR (try_cast(f[3] AS TIMESTAMP) >= '0001-01-01' AND regexp_full_match(
                f[3], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?'
            )) THEN 'ok' ELSE 'bad_time' END AS status,
        CASE WHEN status = 'ok' THEN f END AS kept
    FROM ({_split_sql("event_lines", csv_exports.EVENT_HEADER)})
)
SELECT line_id, status, kept[1] AS event_id, kept[2] AS user_id, kept[3]::TIMESTAMP AS event_ts,
    kept[4] AS event_name, kept[5] AS session_id, kept[6] AS platform, kept[7] AS feature,
    kept[8] AS experiment_group
FROM judged
"""


def etl_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the processed tables from tables of raw CSV lines and return user features."""
    output_dir = output_dir or create_scratch_folder(spark, "csv-etl")
    lines = (
        table.read(spark, data_dir) for table in (tables.USER_LINES, tables.EVENT_LINES)
    )
    write_tables_from_lines(*lines, output_dir)
    return tables.USER_FEATURES.read(spark, output_dir)


ETL_FROM_CSV_SQL = rf"""
WITH app_events AS (
    SELECT line_id AS ingest_seq, * FROM ({CSV_EVENTS_READ_SQL}) WHERE status = 'ok'
),
app_users AS (
    SELECT f[1] AS user_id, try_cast(f[2] AS DATE) AS signup_date, f[3] AS country,
        f[4] AS device, f[5] AS acquisition_channel, f[6] AS age_group, f[7] AS experiment_group,
        f[8] AS plan
    FROM ({_split_sql("user_lines", schemas.USER_COLUMNS)})
    WHERE sound AND user_id IS NOT NULL AND signup_date >= '0001-01-01'
        AND regexp_full_match(f[2], '\d{{4}}-\d\d-\d\d')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id) = 1
)
SELECT * FROM ({USER_FEATURES_SQL})
"""
