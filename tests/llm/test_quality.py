"""Test quality metrics against brute force and filtering against labels. Low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, lit

from tests.llm import corpora
from tests.llm.corpora import collect_by_id, make_documents_df, generate_prose
from waymark.llm import quality, queries

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0d]+"


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_metrics_match_reference_for_repetitive_and_edge_case_documents(spark):
    rng = random.Random(8)
    fragments = ["a ", "a ", "b ", "A\n", "\n", " \n", "#é\t", "\xa0"]
    rows = [(100 + n, "".join(rng.choices(fragments, k=n % 70))) for n in range(210)]
    rows += [
        (400 + n, "x " * n) for n in (4, 5, 6, 30_000)
    ] + corpora.EDGE_CASE_DOCUMENTS
    assessments = quality.assess_quality(
        corpora.with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter(
        (row.doc_id, *map(row.asDict().get, METRIC_COLUMNS)) for row in assessments
    ) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, *_ in rows
    )
    assert not any(row.kept and row.base_failed for row in assessments)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1.0, 0.0], [1.0, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = [quality.jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs]
    distance_to_uniform = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert spark.range(1).select(array(*distances)).first()[0] == pytest.approx(
        [0, 1, distance_to_uniform]
    )


def test_rejects_low_quality_documents_even_when_their_duplicates_dominate(spark):
    clean = [
        (i, generate_prose(i, 60 + 5 * i, ("en", "de")[i % 2]), ("en", "de")[i % 2])
        for i in range(80)
    ]
    clean += [
        (80, generate_prose(80, 400), None),
        (81, generate_prose(81, 400, "de"), "rare"),
    ]
    clean.append((82, "A B C D E F G H I J", "en"))
    keywords = " ".join(
        word for word in generate_prose(1, 700).split() if len(word) > 4
    )
    low_quality = {
        100: (generate_prose(100).upper(), "unusual_characters"),
        101: (generate_prose(101).replace(" ", " | "), "unusual_characters"),
        102: (keywords, "unusual_words"),
        103: (generate_prose(103, 500, "de"), "unusual_words"),
        104: (generate_prose(104, 12) * 20, "repetitive"),
        105: ("Too few words.", "too_short"),
    }
    duplicates = [
        (1000 + i, generate_prose(0, 200).replace(" ", "$$$ ")) for i in range(200)
    ]
    docs = make_documents_df(
        spark,
        [*clean, *[(i, text) for i, (text, _) in low_quality.items()], *duplicates],
    )
    assessments = collect_by_id(quality.assess_quality(docs))
    assert {i for i, row in assessments.items() if row.kept} == {
        doc_id for doc_id, *_ in clean
    }
    assert {i: assessments[i].reason for i in low_quality} == {
        i: reason for i, (_, reason) in low_quality.items()
    }
    assert (
        assessments[81].word_distance is None
        and assessments[81].character_distance < 0.1
    )
    assert assessments[82].character_distance is None


def test_filtering_preserves_schema_and_row_values(spark):
    docs = corpora.make_edge_case_documents_df(spark)
    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = [row for row in docs.collect() if len((row.text or "").split()) >= 10]
    assert Counter(filtered_df.collect()) == Counter(expected)


def test_sample_corpus_assessments_match_labels(spark, sample_dir):
    texts = corpora.read_column_mapping(sample_dir, "documents", "doc_id", "text")
    labels = corpora.read_column_mapping(sample_dir, "labels", "doc_id", "quality")
    assessments = collect_by_id(queries.quality_assessments(spark, sample_dir))
    assert all(
        tuple(assessments[i][1:7]) == reference_quality_metrics(text)
        for i, text in texts.items()
    )
    matches = [
        assessments[i].kept == label
        for i, label in labels.items()
        if not assessments[i].base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)
