"""Helpers for comparing Spark results with DuckDB queries and reading scan and shuffle metrics."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps the DuckDB types used in query results to Spark type names.
SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its schema and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        schema_rows = conn.sql(f"DESCRIBE {query}").fetchall()
        columns = [
            (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in schema_rows
        ]
        return columns, conn.sql(query).fetchall()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its rows."""
    return run_sql(data_dir, query)[1]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, query)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_same_rows(df.collect(), rows)


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the number of rows scanned by an already collected DataFrame with no shuffles."""
    scan = collected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_scanned_paths(df: DataFrame) -> list[str]:
    """Return the plan's input paths, one entry per Parquet scan. AQE must be disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return [
        leaf.relation().location().rootPaths().mkString(",")
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of shuffle records written. AQE must be disabled."""
    return _sum_plan_metric(df, "shuffleRecordsWritten")


def count_shuffled_bytes(df: DataFrame) -> int:
    """Like :func:`count_shuffled_rows`, but return the compressed shuffle bytes written."""
    return _sum_plan_metric(df, "shuffleBytesWritten")


def _sum_plan_metric(df: DataFrame, metric_name: str) -> int:
    def sum_subtree(node) -> int:
        metric = node.metrics().get(metric_name)
        value = metric.get().value() if metric.isDefined() else 0
        return value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
