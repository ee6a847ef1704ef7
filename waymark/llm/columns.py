"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# Word delimiters: exactly the characters that \s matches in Spark regular expressions.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace into an array of non-empty words."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs. Sorts by ID, nulls last."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Catalyst inlines a regular column's expression into later filters and higher-order functions,
    which turns one pass over a text into one pass per word. Generator output is not inlined.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))
