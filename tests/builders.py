"""Builders for small synthetic test rows and tables."""

import random
from collections.abc import Iterable
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waymark.sources import schemas, tables

RAW_TABLES = (
    tables.USERS,
    tables.EVENTS,
    tables.USER_REVISIONS,
    tables.USER_LINES,
    tables.EVENT_LINES,
    tables.EVENT_KINDS,
    tables.FUNNEL_STEPS,
    tables.ROADMAP_IDEAS,
    tables.ACQUISITION_SPEND,
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_arrivals = count(1)


def parse_timestamp(moment: str | datetime | None) -> datetime | None:
    """Parse an ISO timestamp string; return a datetime or None unchanged."""
    return datetime.fromisoformat(moment) if isinstance(moment, str) else moment


def user(user_id: str, signup: str = "2025-01-01", **columns: object) -> dict:
    """Build a row for the users table; unspecified columns are null."""
    return {"user_id": user_id, "signup_date": date.fromisoformat(signup), **columns}


def make_event(
    user_id: str | None,
    event_name: str | None = "app_opened",
    moment: str | datetime | None = "2025-01-01 12:00",
    **columns: object,
) -> dict:
    """Build an event row with a unique id and a monotonically increasing ``ingest_seq``."""
    ingest_seq = next(_arrivals)
    return {
        "ingest_seq": ingest_seq,
        "event_id": f"event-{ingest_seq}",
        "user_id": user_id,
        "event_ts": parse_timestamp(moment),
        "event_name": event_name,
        "session_id": "session",
        "received_at": parse_timestamp(moment or "2025-01-01"),
        **columns,
    }


def make_large_events(n_events: int, n_bytes: int) -> list[dict]:
    """Build events whose properties hold a total of ``n_bytes`` of incompressible random data."""
    rng = random.Random(1)
    return [
        make_event("a", properties=rng.randbytes(n_bytes // n_events).hex())
        for _ in range(n_events)
    ]


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema string and dict or tuple rows."""
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, dict) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dict or tuple rows."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_users_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the users schema."""
    return make_df(spark, schemas.USERS, rows)


def make_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the events schema."""
    return make_df(spark, schemas.EVENTS, rows)


def write_raw_tables(folder: Path, **rows_by_table: Iterable[dict | tuple]) -> str:
    """Write all raw tables to ``folder`` as Parquet; unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in RAW_TABLES:
        rows = rows_by_table.get(table.name, [])
        pq.write_table(make_arrow_table(table.schema, rows), table.path(str(folder)))
    return str(folder)


def collect_column(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by ``order_by`` (by default, the column itself)."""
    rows = sorted(df.collect(), key=lambda row: row[order_by or column])
    return [row[column] for row in rows]
