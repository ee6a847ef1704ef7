"""Parsers for the assistant telemetry in the ``properties`` JSON column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    regexp_replace,
    when,
)

from waymark.functions.columns import ColumnOrName, as_column

_PROPERTIES_SCHEMA = "model string, status string, latency_ms string, rating string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_assistant_properties(properties: ColumnOrName) -> Column:
    """Parse JSON into a struct of model, status, latency_ms and rating strings; null if malformed.

    Spark's parser ignores content after the first value and returns partial results for truncated
    input. Wrapping the JSON in an envelope object with a trailing sentinel field detects both.
    Trailing key-value pairs would still be valid in that envelope, so the input must also parse
    as a single array element.
    """
    text = as_column(properties)
    # The parser would otherwise normalise a latency of -0 to the valid string "0".
    negative_zero_pattern = r'("latency_ms"\s*:\s*-0)(?=\s*[,}])'
    body = when(
        text.contains("-0"), regexp_replace(text, negative_zero_pattern, "$1.0")
    ).otherwise(text)
    envelope = concat(lit('{"body":'), body, lit(',"complete":true}'))
    schema = f"body struct<{_PROPERTIES_SCHEMA}>, complete boolean, broken string"
    parsed = array(from_json(envelope, schema, _STRICT_JSON_OPTIONS))
    valid_envelope = get(
        F.filter(parsed, lambda x: x["complete"] & x["broken"].isNull()), 0
    )
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(is_single_value, valid_envelope["body"])


def parse_non_negative_int(text: Column) -> Column:
    """Parse a string of one to nine digits as a long; return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("long"))
