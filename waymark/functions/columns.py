"""Helpers for column aliases, predicates and aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    lit,
    shiftrightunsigned,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def literal_map(entries: Mapping[str, float]) -> Column:
    """Build a literal map column from a small mapping."""
    return create_map(*[lit(item) for entry in entries.items() for item in entry])


def hash_uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def is_event(*names: str) -> Column:
    """Check whether ``event_name`` exactly matches any of ``names``; null if it is null."""
    return col("event_name").isin(*names)


def is_true(condition: Column) -> Column:
    """Return the condition with nulls coalesced to false."""
    return coalesce(condition, lit(False))


def count_rows() -> Column:
    """Return an aggregate expression that counts rows."""
    return count(lit(1))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))
