"""Tests for line-level deduplication and text reassembly."""

from collections import Counter

from tests.comparison import assert_matches_sql
from tests.llm import corpora
from tests.llm.corpora import make_documents_df
from waymark.llm import queries
from waymark.llm.line_dedup import drop_repeated_lines

TEXTS = {
    3: "All rights reserved\nshort one\nmine and only mine\nAll rights reserved",
    5: " \tALL RIGHTS RESERVED\r\nshort one\n\nÉgalité pour tous\nall rights reserved\n",
    8: "égalité pour tous\nsaid twice here\nsaid twice here\n all rights reserved\n0123456789",
    9: "0123456789",
}


def test_duplicate_line_is_kept_in_first_document(spark, nothing_is_small):
    assert sorted(
        drop_repeated_lines(make_documents_df(spark, TEXTS.items())).collect()
    ) == [
        (3, TEXTS[3], 4, 0),
        (5, "short one\n\nÉgalité pour tous\n", 6, 2),
        (8, TEXTS[8], 5, 0),
        (9, "", 1, 1),
    ]


def test_threshold_counts_distinct_documents(spark):
    rows = [(1, "a\nb\nb\nb"), (2, "a\nb"), (2, "a\nb"), (3, "c\na")]
    result = drop_repeated_lines(
        make_documents_df(spark, rows), 3, min_length=1, keep_first=False
    )
    assert [row.text for row in sorted(result.collect())] == ["b\nb\nb", "b", "b", "c"]


def test_handles_edge_case_documents(spark):
    actual = drop_repeated_lines(corpora.make_edge_case_documents_df(spark)).collect()
    duplicate = (None, corpora.generate_prose(5))
    rows = corpora.EDGE_CASE_DOCUMENTS
    expected = [
        (i, "" if (i, text) == duplicate else text or "") for i, text, *_ in rows
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert {row.n_lines for row in actual if row.doc_id in (1, 2)} == {1}


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries.DEDUPLICATED_LINES_SQL)
