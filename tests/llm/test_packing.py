"""Test best-fit packing against a linear search, and round-trip documents through packed sequences."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.llm import corpora
from waymark.llm import packing, queries

END_TOKEN_ID = 50256


def validate_and_extract_segments(rows) -> list[tuple[int, int, tuple[int, ...]]]:
    """Validate the packed rows and return their segments as (doc_id, offset, token IDs) tuples."""
    segments = []
    for row in rows:
        ids, positions = (
            np.frombuffer(x, row.id_type) for x in (row.input_ids, row.position_ids)
        )
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert (ids[row.n_tokens :] == END_TOKEN_ID).all() and not positions[
            row.n_tokens :
        ].any()
        bounds = pairwise(row.cu_seqlens)
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, bounds, strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            segments.append((doc_id, offset, tuple(ids[start:end].tolist())))
    return segments


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_fullest_bin_with_enough_capacity(capacity):
    lengths = sorted(
        random.Random(capacity).choices(range(1, capacity + 1), k=300), reverse=True
    )
    remaining_capacity = []
    for length, bin_index in zip(
        lengths, packing.pack_best_fit(lengths, capacity), strict=True
    ):
        candidates = [
            remaining for remaining in remaining_capacity if remaining >= length
        ]
        if not candidates:
            remaining_capacity.append(capacity)
        assert remaining_capacity[bin_index] == min(candidates, default=capacity)
        remaining_capacity[bin_index] -= length


def test_sample_corpus_round_trips_with_low_padding(spark, sample_dir, library):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert {len(row.input_ids) for row in rows} == {2 * 2048}
    assert sum(row.n_tokens for row in rows) > 0.99 * 2048 * len(rows)
    reconstructed = defaultdict(list)
    for doc_id, offset, ids in sorted(validate_and_extract_segments(rows)):
        assert offset == len(reconstructed[doc_id]) and offset % 2048 == 0
        reconstructed[doc_id] += ids
    texts = corpora.read_column_mapping(sample_dir, "documents", "doc_id", "text")
    encodings = library.encode_batch(list(texts.values()))
    assert reconstructed == {
        doc_id: [*encoding.ids, END_TOKEN_ID]
        for doc_id, encoding in zip(texts, encodings)
    }


def test_edge_case_packing_is_independent_of_partitioning(spark, tokenizer, library):
    docs = corpora.make_edge_case_documents_df(spark)
    first, second = (
        sorted(packing.pack_documents(df, tokenizer, 64, shard_bytes=100_000).collect())
        for df in (docs, docs.repartition(3))
    )
    assert first == second and len({row.shard for row in first}) > 1
    expected = Counter()
    for doc_id, text, *_ in corpora.EDGE_CASE_DOCUMENTS:
        ids = (*library.encode(text or "").ids, END_TOKEN_ID)
        expected.update((doc_id, i, ids[i : i + 64]) for i in range(0, len(ids), 64))
    assert Counter(validate_and_extract_segments(first)) == expected


def test_matrices_can_be_memory_mapped(spark, tokenizer, tmp_path):
    docs = corpora.make_documents_df(
        spark, [(i, corpora.generate_prose(i, i)) for i in range(60)]
    )
    packed_df = packing.pack_documents(docs, tokenizer, 32, 4000)
    out_dir = tmp_path / "two words"
    manifest = packing.write_matrices(packed_df, str(out_dir)).collect()
    rows = sorted(packed_df.collect())
    assert sum(shard.n_tokens for shard in manifest) == sum(
        row.n_tokens for row in rows
    )
    for shard in manifest:
        ids, positions, cu_seqlens, offsets = (
            np.load(out_dir / name, "r") for name in shard.files
        )
        assert ids.shape == positions.shape == (shard.n_sequences, 32)
        assert [
            (ids[i].tobytes(), positions[i].tobytes(), cu_seqlens[start:end].tolist())
            for i, (start, end) in enumerate(pairwise(offsets))
        ] == [
            (r.input_ids, r.position_ids, r.cu_seqlens)
            for r in rows
            if r.shard == shard.shard
        ]
    with pytest.raises(FileExistsError):
        packing.write_matrices(packed_df, str(out_dir))
