"""Byte-level BPE encoding and decoding as column functions. No shuffle is required.

Each task splits a few megabytes of text at a time into words, encodes each distinct word once (see
:mod:`waymark.llm.vocabulary`) and reassembles the token IDs in their original order.
"""

import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, make_valid_utf8

from waymark.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    iter_chunks,
    release_memory_after,
)
from waymark.llm.vocabulary import Vocabulary
from waymark.llm.word_splitting import build_code_point_categories, split_words

DEFAULT_FILE = "byte_bpe_50k.json"
# Chunk size, in bytes when encoding and in token IDs when decoding.
_PORTION = 4 << 20
_REMEMBERED_WORDS = 1_000_000
_NOTHING = pa.array([], pa.large_binary())


class _WordCache:
    """Cache of token IDs by word, to avoid re-encoding repeated words. Cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = _NOTHING
        self.ids = _NOTHING

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's 32-bit token IDs, packed into a binary value."""
        if len(self.words) > _REMEMBERED_WORDS:
            self.words = self.ids = _NOTHING
        n_cached = len(self.words)
        requested = words.dictionary_encode()
        merged = pa.concat_arrays(
            [self.words, requested.dictionary]
        ).dictionary_encode()
        if len(merged.dictionary) > n_cached:
            encoded = self.vocabulary.encode_words(merged.dictionary[n_cached:])
            new_ids = to_binary_array(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()
            )
            self.words, self.ids = merged.dictionary, pa.concat_arrays(
                [self.ids, new_ids]
            )
        return self.ids.take(merged.indices[n_cached:]).take(requested.indices)


class Tokenizer:
    """BPE tokenizer that produces the same IDs as the ``tokenizers`` library for the same file.

    No tokens are added or truncated. The vocabulary, whose size is fixed by the file, is
    serialized to the executors with each task.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.kinds = build_code_point_categories()

    def encode(self, text: Column) -> Column:
        """Encode text as token IDs. Null or empty text produces an empty array.

        Special token strings map to their token IDs, and invalid UTF-8 is replaced with U+FFFD.
        Each row is encoded in full and independently of duplicate rows or other columns.
        """
        return self._over_ids(text, "array<int>", lambda ids: ids)

    def count(self, text: Column) -> Column:
        """Count the tokens in the text without transferring the IDs back from Python."""
        return self._over_ids(
            text, "long", lambda ids: ids.value_lengths().cast(pa.int64())
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def with_decoded_text(ids: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["ids", "decoded"]
            )

        return self._over_ids(text, "ids array<int>, decoded string", with_decoded_text)

    def decode(self, ids: Column) -> Column:
        """Decode token IDs, including special tokens. A null array produces an empty string.

        Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        @arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            chunks = (
                iter_chunks(batch, batch.offsets.to_numpy(), _PORTION)
                for batch in batches
            )
            return release_memory_after(
                map(self.decode_batch, chain.from_iterable(chunks))
            )

        return decode_udf(coalesce(ids, array()))

    def _over_ids(
        self,
        text: Column,
        result_type: str,
        postprocess: Callable[[pa.ListArray], pa.Array],
    ) -> Column:
        @arrow_udf(result_type)
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return release_memory_after(
                map(postprocess, chain.from_iterable(map(self.encode_batch, batches)))
            )

        return encode_udf(sanitize_text(text))

    def encode_batch(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield token IDs in chunks for texts already cleaned by :func:`sanitize_text`."""
        word_cache = _WordCache(self.vocabulary)
        for chunk in iter_chunks(texts, flatten_bytes(texts)[1], _PORTION):
            words, text_offsets = split_words(
                chunk, self.kinds, self.vocabulary.specials
            )
            id_chunks = map(
                word_cache.ids_of, iter_chunks(words, flatten_bytes(words)[1], _PORTION)
            )
            data, offsets = flatten_bytes(pa.concat_arrays([_NOTHING, *id_chunks]))
            ids = data.view(np.int32)
            yield pa.ListArray.from_arrays(offsets[text_offsets] // ids.itemsize, ids)

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Decode each array of token IDs to a string."""
        unknown_id = self.vocabulary.size
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        data, offsets = flatten_bytes(self.vocabulary.texts.take(lookup_ids))
        texts = to_binary_array(
            data, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.as_py().decode(errors="replace") for text in texts], pa.string()
        )


def sanitize_text(text: Column) -> Column:
    """Prepare text for encoding: replace null with an empty string and repair invalid UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a JSON file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a file, or set TOKENIZER_DIR to the folder of {DEFAULT_FILE}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return _load_tokenizer_cached(path, os.path.getmtime(path))


@cache
def _load_tokenizer_cached(path: str, _changed_at: float) -> Tokenizer:
    return Tokenizer(Vocabulary.from_file(path))
