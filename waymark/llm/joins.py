"""Skew-resistant joins that stay balanced even when one key has a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from waymark.llm.columns import document_key
from waymark.session import get_shuffle_partitions

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 100_000


def with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` column hashed from ``spread_by``, with enough values for nearly every task."""
    n_salts = 2 * get_shuffle_partitions(rows.sparkSession)
    # A non-nullable salt stops joins from pushing down a null filter, so shuffles can be reused.
    return rows.withColumn("salt", zeroifnull(pmod(xxhash64(spread_by), lit(n_salts))))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table with one row per key. Both should be cheap to re-read.

    A small lookup table is broadcast. Otherwise ``rows`` is salted by the ``spread_by`` column, and
    each lookup row is replicated only to the salts that occur for its key: once for a rare key, and
    to every task for a hot key.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(join_keys), how)
    salted_rows = with_salt(rows, spread_by)
    salted_lookup = (
        salted_rows.select(*join_keys, "salt").distinct().join(lookup, list(join_keys))
    )
    return salted_rows.join(salted_lookup, [*join_keys, "salt"], how).drop("salt")


def filter_documents_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key in the ``document`` column of ``selected_keys``.

    Rows with the same key are deduplicated to the one whose non-text columns sort first as JSON.
    """
    dedup_window = Window.partitionBy("document").orderBy(
        to_json(col("row").dropFields("text"))
    )
    # Match the join key types exactly so that the window can reuse the join's shuffle.
    join_key = document_key().cast(selected_keys.schema["document"].dataType)
    return (
        docs.select(join_key.alias("document"), struct("*").alias("row"))
        .join(selected_keys, "document", "left_semi")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .select("row.*")
    )
