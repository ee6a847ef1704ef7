"""Test SimHash fingerprints, covering masks and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_id,
    reference_connected_components,
    make_documents_df,
    generate_prose,
)
from waymark.llm import queries, simhash

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None, n: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_pairs_within_radius(
    fingerprints: dict[int, int], radius: int
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = simhash.build_covering_masks(radius)
    for fixed_bits, mask_family in [
        (0, masks),
        (masks[-1], simhash.build_covering_masks(radius, masks[-1])),
    ]:
        free_bits = [1 << i for i in range(64) if not fixed_bits >> i & 1]
        assert all(mask & fixed_bits == fixed_bits for mask in mask_family)
        for differing_bits in combinations(free_bits, radius):
            assert any(not mask & sum(differing_bits) for mask in mask_family)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = corpora.read_column_mapping(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    actual = collect_by_id(queries.near_duplicate_groups(spark, sample_dir))
    assert {i: row.fingerprint for i, row in actual.items()} == {
        i: f"{fingerprint:016x}" for i, fingerprint in fingerprints.items()
    }
    assert {i: row.component_id for i, row in actual.items()} == components


def test_near_duplicates_are_grouped_transitively(spark, nothing_is_small):
    words = generate_prose(1, 1500).split()
    texts = {100 - i: " ".join(words[3 * i :]) for i in range(80)}
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 2
        for a, b in components.items()
    )
    actual = collect_by_id(
        simhash.find_near_duplicates(make_documents_df(spark, texts.items()))
    )
    assert {i: (row.component_id, row.kept) for i, row in actual.items()} == {
        i: (component_id, component_id == i) for i, component_id in components.items()
    }


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(2)
    unmasked_positions = [
        i for i in range(63) if not simhash.build_covering_masks(2)[0] >> i & 1
    ]
    fingerprints = {
        -1 ^ sum(1 << i for i in rng.sample(unmasked_positions, 5)) for _ in range(900)
    }
    df = make_df(spark, "fingerprint bigint", [(bits,) for bits in fingerprints])
    edges = simhash.find_near_duplicate_edges(df, radius=2, bucket_size=8).collect()
    expected = reference_connected_components(
        fingerprints, find_pairs_within_radius({bits: bits for bits in fingerprints}, 2)
    )
    assert 100 < len(set(expected.values())) < 800
    assert reference_connected_components(fingerprints, edges) == expected


def test_handles_edge_case_documents(spark):
    docs = corpora.make_edge_case_documents_df(spark)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    ids = [row.doc_id for row in deduped_df.collect()]
    assert sorted(ids, key=str) == sorted(
        [-9, 1, 4, 5, 6, 7, 7, 2**63 - 1, None], key=str
    )


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [None, "", "A", "a B", "a\x0bb\x0cc", "É a b c", "x y x y x y z"]
    texts.append(corpora.LONG_TEXT * 3)
    df = make_documents_df(spark, enumerate(texts)).select(
        "text", simhash.fingerprint(col("text"))
    )
    for text, fingerprint in df.collect():
        assert fingerprint & ALL_BITS == reference_simhash(text)
