"""Parse the app's CSV exports (RFC 4180, one record per line) without failing on malformed lines.

Spark's CSV reader silently repairs broken quoting, so each line is first validated against the
CSV grammar. Only well-formed lines are parsed with the declared schema.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    split,
    url_decode,
    when,
)

from waymark.functions.columns import count_rows
from waymark.sources.schemas import USER_COLUMNS
from waymark.sources.scratch import materialize
from waymark.sources.tables import explaining_absence

OK = "ok"
BAD_FIELDS = "bad_fields"
BAD_TIME = "bad_time"
BAD_DATE = "bad_date"
MISSING_USER_ID = "missing_user_id"

# The header of an event export and the corresponding output column names.
EVENT_HEADER = (
    "event_id",
    "user_id",
    "timestamp",
    "event_name",
    "session_id",
    "platform",
    "feature",
    "experiment_group",
)
EVENT_COLUMNS = tuple(
    "event_ts" if name == "timestamp" else name for name in EVENT_HEADER
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-5][0-9](?:\.[0-9]{1,6})?"
_RFC_4180_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read exports as ``line_id, file_name, line_text``, numbered by file name and then line.

    Deduplication keeps an event's first delivery, so line order must be stored in a column. Large
    files are still read in parallel: each block numbers its own lines, and a table with one row
    per block supplies the offsets.
    """
    with explaining_absence("a CSV file", path, "the app's CSV export"):
        raw_lines = spark.read.text(path)
    block_keys = ["file_path", "file_block_start"]
    lines = materialize(
        raw_lines.select(
            *[f"_metadata.{name}" for name in block_keys],
            source_file_name().alias("file_name"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(Window.orderBy(*block_keys))
    offsets = (
        lines.groupBy(*block_keys)
        .agg(count_rows().alias("n_lines"), F.max("place").alias("last_place"))
        .select(*block_keys, (cumulative_lines - col("last_place")).alias("offset"))
    )
    line_id = col("place") + col("offset")
    return lines.join(offsets, block_keys).select(
        line_id.alias("line_id"), "file_name", "line_text"
    )


def source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def parse_events(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the typed event fields to a batch or streaming DataFrame of lines.

    Headers and empty lines are skipped. The status is ``ok``, ``bad_fields`` (broken quoting or
    the wrong number of fields) or ``bad_time``; fields are null unless the status is ``ok``.
    """
    fields = _extract_fields(EVENT_HEADER)
    event_ts = _cast_if_matches(
        fields["timestamp"], _TIMESTAMP_PATTERN, "timestamp_ntz"
    )
    status = (
        when(col("record").isNull(), BAD_FIELDS)
        .when(fields["timestamp"].isNotNull() & event_ts.isNull(), BAD_TIME)
        .otherwise(OK)
    )
    values = {name: fields.get(name, event_ts) for name in EVENT_COLUMNS}
    return _with_parse_result(_parse_records(lines, EVENT_HEADER), status, values)


def parse_users(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the typed user fields to a DataFrame of lines.

    A user ID and a valid signup date are required, so the status is ``ok``, ``bad_fields``,
    ``missing_user_id`` or ``bad_date``.
    """
    fields = _extract_fields(USER_COLUMNS)
    fields["signup_date"] = _cast_if_matches(
        fields["signup_date"], _DATE_PATTERN, "date"
    )
    status = (
        when(col("record").isNull(), BAD_FIELDS)
        .when(fields["user_id"].isNull(), MISSING_USER_ID)
        .when(fields["signup_date"].isNull(), BAD_DATE)
        .otherwise(OK)
    )
    return _with_parse_result(_parse_records(lines, USER_COLUMNS), status, fields)


def _parse_records(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse each line into a ``record`` struct of string fields, or null if it is malformed."""
    text = col("line_text")
    record_pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(header) - 1}}}\z"
    # Most lines have no quotes, and counting their commas is much cheaper than the full regex.
    is_well_formed = when(text.contains('"'), text.rlike(record_pattern)).otherwise(
        size(split(text, ",")) == len(header)
    )
    schema = ", ".join(f"`{name}` string" for name in header)
    return lines.filter(~text.isin("", ",".join(header))).withColumn(
        "record", when(is_well_formed, from_csv(text, schema, _RFC_4180_OPTIONS))
    )


def _extract_fields(header: Sequence[str]) -> dict[str, Column]:
    return {name: col("record")[name] for name in header}


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _with_parse_result(
    records: DataFrame, status: Column, values: Mapping[str, Column]
) -> DataFrame:
    is_valid = col("status") == OK
    return (
        records.withColumn("status", status)
        .withColumns({name: when(is_valid, value) for name, value in values.items()})
        .drop("record")
    )
