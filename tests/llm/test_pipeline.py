"""Test the pipeline end to end on known cases, and every query on empty tables. All texts are synthetic."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import make_arrow_table
from tests.llm import corpora
from tests.llm.corpora import generate_prose
from tests.test_lost_executors import simulate_executor_loss
from waymark.llm import queries, tables

CLEAN_TEXTS = {i: generate_prose(i, 80 + i) for i in range(10, 130)}
DIRTY_TEXTS = {
    200: CLEAN_TEXTS[10].replace(" ", "  "),
    201: CLEAN_TEXTS[11],
    202: CLEAN_TEXTS[12].lower(),
    203: generate_prose(203).upper(),
    204: None,
}


def write_documents(data_dir, **rows_by_table) -> str:
    for table in (tables.DOCUMENTS, tables.PAGES, tables.CONVERSATIONS):
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(table.name, [])),
            table.path(data_dir),
        )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, library, monkeypatch, capsys
):
    def with_executor_loss(stage):
        def run_stage_then_lose_executors(*args):
            result = stage(*args)
            simulate_executor_loss(spark)
            return result

        return run_stage_then_lose_executors

    stages = [
        (name, with_executor_loss(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    texts = CLEAN_TEXTS | DIRTY_TEXTS
    rows = [
        (i, text, "en", "books" if i % 4 == 0 else "web", None)
        for i, text in texts.items()
    ]
    data_dir = write_documents(tmp_path, documents=rows + rows[:5])
    out_dir = str(tmp_path / "stages")
    encoded = corpora.collect_by_id(corpus_pipeline.run(spark, data_dir, out_dir))

    stage_outputs = [
        pq.read_table(f"{out_dir}/{name}.parquet") for name, _ in stages[:-1]
    ]
    assert {" ".join(table.column_names) for table in stage_outputs} == {
        "doc_id text lang source n_chars"
    }
    filtered, deduped, near_deduped, mixed = (
        sorted(table["doc_id"].to_pylist()) for table in stage_outputs
    )
    assert set(filtered) == set(texts) - {203, 204}
    assert deduped == sorted(set(filtered) - {10, 201})
    assert near_deduped == sorted(set(deduped) - {202})
    assert set(mixed) < set(near_deduped) and len(mixed) == pytest.approx(
        0.7 * len(near_deduped), rel=0.2
    )
    assert {i: row.token_ids for i, row in encoded.items()} == {
        i: library.encode(texts[i]).ids for i in mixed
    }

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name, _ in stages])
    assert (
        corpora.collect_by_id(corpus_pipeline.run(spark, data_dir, out_dir)) == encoded
    )
    corpus_pipeline.main([data_dir, out_dir])
    counts = map(len, (filtered, deduped, near_deduped, mixed, encoded))
    expected_lines = [
        f"{name}: {count} rows" for (name, _), count in zip(stages, counts)
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines


def test_every_query_accepts_empty_tables(spark, tmp_path):
    data_dir = write_documents(tmp_path)
    entry_points = [
        function
        for _, function in inspect.getmembers(queries, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
    ]
    with ThreadPoolExecutor(4) as pool:
        all_queries = [corpus_pipeline.run, *entry_points]
        results = pool.map(lambda query: query(spark, data_dir).collect(), all_queries)
    assert list(results) == [[]] * 11
