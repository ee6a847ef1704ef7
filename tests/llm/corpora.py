"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
FUNCTION_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "document row salt count name level value position hash fingerprint kept repeat rank band "
    "words lines key rate n_tokens topic a.b"
).split()


def generate_prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of random words, about a third of which are function words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS[lang])
            if rng.random() < 1 / 3
            else "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 9)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


LONG_TEXT = "\n".join(generate_prose(seed, 600) for seed in range(1000, 1100))
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\n\x0b\x0c\r", "en", "web"),
    (4, "one", "en", None),
    (5, generate_prose(5), None, "web"),
    (6, generate_prose(6), "en", "web"),
    (6, generate_prose(6), "en", "web"),
    (7, generate_prose(7), "en", "books"),
    (7, generate_prose(70), "en", "books"),
    (None, generate_prose(8), "en", "books"),
    (None, generate_prose(5), "en", "books"),
    (-9, "Ünï çödé \U0001f600 \x00 日本語 <|endoftext|>", "xx", ""),
    (2**63 - 1, LONG_TEXT, "en", "books"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return make_df(
        spark, SCHEMA, [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    )


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blanks, duplicate rows and ids, long text and name conflicts."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict keyed by id, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_column_mapping(
    data_dir: str, table: str, key_col: str, value_col: str
) -> dict:
    """Read two columns of a Parquet table into a dict without using Spark."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row[key_col]: row[value_col] for row in rows}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
