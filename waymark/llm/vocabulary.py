"""A byte-level BPE vocabulary with vectorized, speculative encoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, 2023). A cheap greedy longest match can therefore be
verified pairwise, and only words that fail verification fall back to standard BPE merging.
"""

import heapq
import json
from array import array
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from waymark.llm.buffers import (
    lengths_to_offsets,
    flatten_bytes,
    iter_chunks,
    expand_spans,
)

# Vectorized loops run once per byte of the longest word, so longer words are handled separately.
_LONG_WORD_THRESHOLD = 128
# Chunk size in bytes, chosen so that the working arrays fit in the CPU cache.
_BYTES_IN_CACHE = 1 << 18
_NO_TOKEN = -1


class Vocabulary:
    """A BPE vocabulary: tokens by id, ranked ``(left, right, merged)`` rules and special tokens."""

    def __init__(
        self,
        tokens: Mapping[int, bytes],
        merges: Sequence[tuple[int, int, int]],
        special_tokens: Mapping[bytes, int],
    ):
        self.specials = dict(special_tokens)
        self.size = max([*tokens, *special_tokens.values()]) + 1
        all_tokens = {
            **tokens,
            **{token_id: text for text, token_id in special_tokens.items()},
        }
        # An extra empty entry represents out-of-vocabulary ids.
        self.texts = pa.array(
            [all_tokens.get(i, b"") for i in range(self.size + 1)], pa.large_binary()
        )
        byte_to_id = {
            text[0]: token_id for token_id, text in tokens.items() if len(text) == 1
        }
        if len(byte_to_id) < 256:
            raise ValueError("the vocabulary must hold every single byte")
        self.byte_token = np.array([byte_to_id[byte] for byte in range(256)])

        self.left, self.right, self.merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        self.never = len(merges)
        self.made_at = np.full(self.size, -1)
        self.made_at[self.merged] = ranks = np.arange(self.never)
        max_input_ranks = np.maximum(self.made_at[self.left], self.made_at[self.right])
        if (self.made_at[self.merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, of tokens made before it"
            )
        self.pairs = pd.Index(self.left * self.size + self.right)
        self._build_trie(
            {token_id: tokens[token_id] for token_id in self._attainable()}
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, rejecting settings that would change the token ids."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        # The file stores printable bytes as is and maps the rest to code points from U+0100 upward.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(printable)), 0x100)
        )
        ids = model["vocab"]
        special_tokens = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        tokens = {
            token_id: text.translate(byte_decoder).encode("latin-1")
            for text, token_id in ids.items()
            if text.encode() not in special_tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special_tokens
        )

    def _attainable(self) -> set[int]:
        """Return tokens that are the BPE encoding of their own bytes. Only these enter the trie."""
        reachable = set(self.byte_token.tolist())
        is_valid = self.compatible(self.left, self.right, until=np.arange(self.never))
        for left, right, merged in (
            np.stack([self.left, self.right, self.merged]).T[is_valid].tolist()
        ):
            if left in reachable and right in reachable:
                reachable.add(merged)
        return reachable

    def _build_trie(self, tokens: Mapping[int, bytes]) -> None:
        # A node's id is the index of its key, parent * 256 + byte. The root is -1.
        nodes, terminals = {}, {}
        for token_id, text in tokens.items():
            node = -1
            for byte in text:
                node = nodes.setdefault(node * 256 + byte, len(nodes))
            terminals[node] = token_id
        self.trie = pd.Index(np.fromiter(nodes, np.int64))
        self.token_at = np.full(len(nodes) + 1, _NO_TOKEN)
        self.token_at[list(terminals)] = list(terminals.values())

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word. Words must be non-empty."""
        chunks = iter_chunks(words, flatten_bytes(words)[1], _BYTES_IN_CACHE)
        return pa.concat_arrays([self._encode(chunk) for chunk in chunks])

    def _encode(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        # Each token id is always stored at the position of the token's first byte.
        tokens = self.longest_matches(data, offsets)

        positions = np.flatnonzero(tokens != _NO_TOKEN)
        word_idx = np.repeat(np.arange(len(words)), np.diff(offsets))[positions]
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        codes, unique_pairs = pd.factorize(
            tokens[positions[pair_idx]] * self.size + tokens[positions[pair_idx + 1]]
        )
        failed = np.zeros(len(words), bool)
        failed[
            word_idx[
                pair_idx[~self.compatible(*np.divmod(unique_pairs, self.size))[codes]]
            ]
        ] = True

        starts = offsets[:-1][failed]
        lengths = np.diff(offsets)[failed]
        is_long = lengths > _LONG_WORD_THRESHOLD
        self._merge_together(data, starts[~is_long], lengths[~is_long], tokens)
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            tokens[start:end] = self._merge_by_heap(data[start:end])

        for text, token_id in self.specials.items():
            for i in np.flatnonzero(pc.equal(words, pa.scalar(text, words.type))):
                tokens[offsets[i]], tokens[offsets[i] + 1 : offsets[i + 1]] = (
                    token_id,
                    _NO_TOKEN,
                )
        is_start = tokens != _NO_TOKEN
        ids = tokens[is_start].astype(np.int32)
        return pa.LargeListArray.from_arrays(lengths_to_offsets(is_start)[offsets], ids)

    def longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Speculatively tokenize by greedy longest match, traversing the trie for all words at once.

        Long words are matched in parallel segments, which is safe as the result is verified later.
        """
        n_segments = -(-np.diff(offsets) // _LONG_WORD_THRESHOLD)
        start = np.repeat(
            offsets[:-1], n_segments
        ) + _LONG_WORD_THRESHOLD * expand_spans(0, n_segments)
        end = np.minimum(
            start + _LONG_WORD_THRESHOLD, np.repeat(offsets[1:], n_segments)
        )
        tokens = np.full(data.size, _NO_TOKEN)
        while start.size:
            next_start = start.copy()
            active = np.arange(start.size)
            node = np.full(start.size, -1)
            position = start
            while active.size:
                node = self.trie.get_indexer(node * 256 + data[position])
                token = self.token_at[node]
                position = position + 1
                hit = np.flatnonzero(token != _NO_TOKEN)
                tokens[start[active[hit]]], next_start[active[hit]] = (
                    token[hit],
                    position[hit],
                )
                remaining = np.flatnonzero((node >= 0) & (position < end[active]))
                active = active[remaining]
                node = node[remaining]
                position = position[remaining]
            start = next_start[next_start < end]
            end = end[next_start < end]
        return tokens

    def compatible(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None
    ) -> np.ndarray:
        """Check for each token pair that no merge ranked below ``until`` crosses its boundary.

        The merges that built both tokens are undone in reverse order, keeping the sub-tokens at the
        boundary. These must not merge with each other before the merge that consumes either one.
        Ties in rank go to the leftmost merge.
        """
        is_valid = np.ones(left.size, bool)
        pair_idx = np.arange(left.size)
        until = self.never if until is None else until
        while pair_idx.size:
            crosses_boundary = self._rank(left, right) < until
            is_valid[pair_idx[crosses_boundary]] = False
            left_rank = self.made_at[left]
            right_rank = self.made_at[right]
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            pair_idx = pair_idx[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            undo_left = left_rank > right_rank
            until = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.right[left_rank], left[active])
            right = np.where(undo_left, right[active], self.left[right_rank])
        return is_valid

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self.pairs.get_indexer(left * self.size + right)
        return np.where(rank < 0, self.never, rank)

    def _merge_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Encode short words into ``tokens`` with exact BPE, one merge per word per iteration."""
        pos = expand_spans(starts, lengths)
        tokens[pos] = self.byte_token[data[pos]]
        ranks = self._rank(tokens[pos], tokens[np.roll(pos, -1)])
        while pos.size:
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self.never
            min_keys = np.minimum.reduceat(
                ranks * pos.size + np.arange(pos.size), offsets[:-1]
            )
            min_rank, left_idx = np.divmod(min_keys, pos.size)
            can_merge = min_rank < self.never
            left_idx = left_idx[can_merge]
            tokens[pos[left_idx]], tokens[pos[left_idx + 1]] = (
                self.merged[min_rank[can_merge]],
                _NO_TOKEN,
            )
            # Ranks of pairs that cross a word boundary are reset above before they are used.
            ranks[left_idx] = self._rank(
                tokens[pos[left_idx]], tokens[pos[(left_idx + 2) % pos.size]]
            )
            ranks[left_idx - 1] = self._rank(
                tokens[pos[left_idx - 1]], tokens[pos[left_idx]]
            )
            remaining = np.repeat(can_merge, lengths)
            remaining[left_idx + 1] = False
            remaining = np.flatnonzero(remaining)
            pos = pos[remaining]
            ranks = ranks[remaining]
            lengths = lengths[can_merge] - 1

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _merge_by_heap(self, word: np.ndarray) -> array:
        """Encode one long word with exact BPE in O(n log n). Heap keys are ``rank * n + index``."""
        n = len(word)
        tokens = array("i", self.byte_token[word])
        heap = []
        next_idx = array("i", range(1, n + 1))
        prev_idx = array("i", range(-1, n))

        def get_pair_rank(i: int) -> int | None:
            has_pair = i >= 0 and next_idx[i] < n
            return (
                self._rank_of.get(tokens[i] * self.size + tokens[next_idx[i]])
                if has_pair
                else None
            )

        def push_pair(i: int) -> None:
            if (rank := get_pair_rank(i)) is not None:
                heapq.heappush(heap, rank * n + i)

        for i in range(n):
            push_pair(i)
        while heap:
            rank, i = divmod(heapq.heappop(heap), n)
            if rank == get_pair_rank(i):
                tokens[i], tokens[next_idx[i]] = self.merged[rank], _NO_TOKEN
                next_idx[i] = next_idx[next_idx[i]]
                prev_idx[next_idx[i]] = i
                push_pair(prev_idx[i])
                push_pair(i)
        return tokens
