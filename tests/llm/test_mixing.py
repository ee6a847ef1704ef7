"""Test raking against hand-computed values and sampled mixtures against their target shares."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit, when

from tests.llm import corpora
from tests.llm.corpora import make_documents_df
from waymark.llm import mixing
from waymark.llm.mixing import Margin, Recipe, sample_mixture


def make_cell_documents(spark, token_counts: dict[tuple[str, str], int]):
    """Create one document per (language, source) cell, with text length equal to its token count."""
    return make_documents_df(
        spark, [(i, "x" * n, *cell) for i, (cell, n) in enumerate(token_counts.items())]
    )


def make_uniform_margins() -> dict[str, Margin]:
    return {name: Margin(col(name), exponent=0) for name in ("lang", "source")}


def count_tokens_by(rows, margin: str, weight_col: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[margin]] += row.n_tokens * row[weight_col]
    return totals


def test_uniform_margins_preserve_odds_ratio_of_2x2_table(spark):
    # The odds ratio is 900 * 100 / (100 * 100) = 9, so diagonal cells get 3x the off-diagonal tokens.
    token_counts = {
        ("en", "web"): 900,
        ("en", "books"): 100,
        ("de", "web"): 100,
        ("de", "books"): 100,
    }
    recipe = Recipe(make_uniform_margins(), token_share=0.2, tolerance=1e-7)
    rows = sorted(
        sample_mixture(
            make_cell_documents(spark, token_counts), length("text"), recipe
        ).collect()
    )
    assert [row.n_tokens * row.rate for row in rows] == pytest.approx([90, 30, 30, 90])


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    docs = make_cell_documents(
        spark,
        {("en", "web"): 900, ("en", None): 300, ("de", "web"): 90, ("de", None): 0},
    )
    recipe = Recipe(make_uniform_margins(), token_share=0.3, max_sweeps=2)
    in_memory = sorted(sample_mixture(docs, length("text"), recipe).collect())
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    distributed = sorted(sample_mixture(docs, length("text"), recipe).collect())
    assert [row.rate for row in distributed] == pytest.approx(
        [row.rate for row in in_memory]
    )
    assert distributed[0].target_gap == pytest.approx(in_memory[0].target_gap)


def test_sample_meets_targets_for_three_margins(spark):
    doc_id = col("doc_id")
    docs = spark.range(30_000).toDF("doc_id").withColumn("text", lit("x"))
    source = (
        when(doc_id % 10 < 7, "web").when(doc_id % 10 < 9, "books").otherwise("spam")
    )
    lang = when((doc_id % 7 < 2) | ((source == "web") & (doc_id % 7 < 6)), "en")
    margins = {
        "source": Margin(source, {"web": 3, "books": 2, "absent": 5}),
        "lang": Margin(lang, {"en": 0.5, None: 0.5}),
        "topic": Margin(doc_id % 3 == 0, exponent=0),
    }
    rows = sample_mixture(
        docs, 1 + doc_id % 11, Recipe(margins, 1.0, max_epochs=4)
    ).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    targets = {
        "source": {"web": 0.6, "books": 0.4, "spam": 0},
        "lang": {"en": 0.5, None: 0.5},
        "topic": {"true": 0.5, "false": 0.5},
    }
    for margin, shares in targets.items():
        expected = {value: share * total_tokens for value, share in shares.items()}
        assert count_tokens_by(rows, margin, "rate") == pytest.approx(
            expected, rel=1e-3
        )
        assert count_tokens_by(rows, margin, "n_copies") == pytest.approx(
            expected, rel=0.02
        )
    assert all(abs(row.n_copies - row.rate) < 1 and row.rate <= 4 for row in rows)


def test_small_source_shortfall_is_redistributed(spark):
    docs = make_cell_documents(
        spark, {("en", "tiny"): 10, ("en", "small"): 190, ("en", "large"): 800}
    )
    recipe = Recipe({"source": Margin(col("source"), exponent=0)}, token_share=0.5)
    rows = sample_mixture(docs, length("text"), recipe).collect()
    expected = {"tiny": 10, "small": 190, "large": 300}
    assert count_tokens_by(rows, "source", "rate") == pytest.approx(expected)


def test_infeasible_explicit_weight_is_reported(spark, caplog):
    docs = make_cell_documents(spark, {("en", "tiny"): 50, ("en", "large"): 950})
    recipe = Recipe(
        {"source": Margin(col("source"), {"tiny": 1, "large": 1})}, token_share=0.4
    )
    assert sample_mixture(
        docs, length("text"), recipe
    ).first().target_gap == pytest.approx(0.75)
    assert "misses a target by 75.00%" in caplog.text


def test_handles_edge_case_documents(spark):
    docs = corpora.make_edge_case_documents_df(spark)
    margins = make_uniform_margins() | {
        "topic": Margin(mixing.keyword_topic(col("text")))
    }
    mixed_df = mixing.mix_documents(
        docs, length("text"), Recipe(margins, token_share=1.0)
    )
    assert Counter(mixed_df.collect()) == Counter(set(docs.collect()))


def test_texts_with_same_keyword_share_topic(spark):
    texts = [
        "harvest",
        "The Harvest, a harvest of potatoes and harvest tomatoes",
        "planets",
        "a b",
    ]
    topic = mixing.keyword_topic(col("text"), n_topics=1000)
    first, second, unrelated, no_keyword = (
        make_documents_df(spark, enumerate(texts)).select(topic).collect()
    )
    assert first == second != unrelated and no_keyword[0] is None
