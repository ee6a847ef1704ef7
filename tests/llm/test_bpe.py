"""Test BPE encoding and decoding against the tokenizers library and a naive reference merge."""

import hashlib
import json
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, unhex

from tests.llm import corpora
from waymark.llm import bpe, queries
from waymark.llm.vocabulary import Vocabulary

# Synthetic text fragments that cover edge cases in the pre-tokenization rules.
EDGE_CASE_FRAGMENTS = [
    *"' s t re ll 's 'll 'S a the é 日本 1 ½ . ! <|endoftext|> <|".split(),
    *(" ", " ", "  ", "\n", "\t", "-" * 40, "a" * 150, "ab" * 90),
    *map(chr, (0x0, 0x1C, 0x85, 0xA0, 0x301, 0x663, 0x2028, 0x3000, 0xFEFF, 0x1F600)),
]


def encode_texts(tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        ids
        for chunk in tokenizer.encode_batch(pa.array(texts))
        for ids in chunk.to_pylist()
    ]


def expected_ids(library, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def reference_bpe_merge(word: bytes, merges: list[tuple[int, int, int]]) -> list[int]:
    pair_to_id = {(left, right): merged for left, right, merged in merges}
    tokens = list(word)
    while candidates := [
        (pair_to_id[pair], i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in pair_to_id
    ]:
        merged, i = min(candidates)
        tokens[i : i + 2] = [merged]
    return tokens


def test_edge_case_texts_match_reference_tokenizer(tokenizer, library):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 10)))
        for _ in range(4000)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x32000)]
    texts += ["".join(map(chr, rng.choices(code_points, k=30))) for _ in range(500)]
    assert encode_texts(tokenizer, texts) == expected_ids(library, texts)


def test_encodes_texts_and_words_exceeding_chunk_size(tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "_PORTION", 1000)
    long_word = "".join(filter(str.isalpha, corpora.generate_prose(1, 4000)))
    texts = ["", corpora.generate_prose(2, 2000), long_word, "", " " * 5000, ""]
    assert encode_texts(tokenizer, texts) == expected_ids(library, texts)


@pytest.mark.parametrize("seed", range(12))
def test_random_merge_orders_match_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = {i: bytes([i]) for i in range(256)}
    merges = []
    token_ids = list(b"ab")
    while len(merges) < 25:
        left, right = rng.choices(token_ids, k=2)
        if (text := tokens[left] + tokens[right]) not in tokens.values() and len(
            text
        ) < 7:
            merges.append((left, right, len(tokens)))
            token_ids.append(len(tokens))
            tokens[len(tokens)] = text
    words = [bytes(rng.choices(b"ab", k=n)) for n in [*range(1, 15)] * 20 + [140, 300]]
    vocabulary = Vocabulary(tokens, merges, {})
    actual = vocabulary.encode_words(pa.array(words)).to_pylist()
    assert actual == [reference_bpe_merge(word, merges) for word in words]

    reachable_ids = [
        token_id
        for token_id in token_ids
        if reference_bpe_merge(tokens[token_id], merges) == [token_id]
    ]
    pairs = [[left, right] for left in reachable_ids for right in reachable_ids]
    assert vocabulary.compatible(*np.array(pairs).T).tolist() == [
        reference_bpe_merge(tokens[a] + tokens[b], merges) == [a, b] for a, b in pairs
    ]


def test_merges_only_words_that_fail_the_fast_path(tokenizer, monkeypatch):
    merged_words = []
    original_merge = tokenizer.vocabulary._merge_together

    def merge_spy(self, data, starts, lengths, output):
        merged_words.extend(
            data[start : start + n].tobytes() for start, n in zip(starts, lengths)
        )
        original_merge(data, starts, lengths, output)

    monkeypatch.setattr(Vocabulary, "_merge_together", merge_spy)
    encode_texts(tokenizer, ["The quick brown fox said thatonthing"])
    assert merged_words == [b" thatonthing"]


def test_edge_case_documents_round_trip(spark, tokenizer, library):
    text = col("text")
    encoded_df = corpora.make_edge_case_documents_df(spark).select(
        text, tokenizer.encode(text).alias("ids")
    )
    rows = encoded_df.select(
        "*", tokenizer.decode(col("ids")), tokenizer.count(text)
    ).collect()
    assert [row.ids for row in rows] == expected_ids(
        library, [row.text or "" for row in rows]
    )
    assert all((decoded, n) == (text or "", len(ids)) for text, ids, decoded, n in rows)


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, tokenizer, library
):
    rng = random.Random(7)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(60_000)]) for _ in range(9)] * 2
    ]
    id_lists += [rng.choices(range(94, 256), k=8) for _ in range(200)]
    df = spark.createDataFrame(pa.table({"ids": [*id_lists, [-1, None, 64], None]}))
    texts = [row[0] for row in df.select(tokenizer.decode(col("ids"))).collect()]
    assert texts == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "a",
        "",
    ]


def test_invalid_utf8_is_read_as_the_replacement_character(spark, tokenizer):
    # Deliberately corrupted: the text ends with a truncated multi-byte character.
    invalid_text = unhex(lit("61E282")).cast("string")
    [result] = spark.range(1).select(tokenizer.round_trip(invalid_text)).first()
    assert result.decoded == "a\N{REPLACEMENT CHARACTER}"


def test_sample_corpus_digests_match_reference(spark, sample_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = corpora.read_column_mapping(sample_dir, "documents", "doc_id", "text")
    assert sorted(queries.token_digests(spark, sample_dir).collect()) == sorted(
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in zip(texts, expected_ids(library, list(texts.values())))
    )


def test_rejects_unsupported_tokenizer_config(library, tmp_path):
    path = tmp_path / "lowercasing.json"
    spec = json.loads(library.to_str())
    path.write_text(json.dumps(spec | {"normalizer": {"type": "Lowercase"}}))
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.load_tokenizer(str(path))
