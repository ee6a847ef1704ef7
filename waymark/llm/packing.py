"""Pack token ids into training sequences using best-fit decreasing (Ding et al., 2024).

Unlike concatenating and chunking, this splits a document only if it exceeds the sequence length,
and still needs very little padding.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from waymark.llm.bpe import Tokenizer, sanitize_text
from waymark.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    expand_spans,
)
from waymark.session import get_shuffle_partitions
from waymark.sources import files

SEQUENCES_SCHEMA = (
    "shard int, row int, n_tokens int, id_type string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)
MANIFEST_SCHEMA = "shard int, n_sequences long, n_tokens long, files array<string>"


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    shard_bytes: int = 8 << 20,
    eos_token: str = "<|endoftext|>",
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append an EOS token to each and pack them into sequences.

    Returns one row per sequence, identified by ``shard`` and ``row``:

    - ``input_ids`` and ``position_ids``: ``sequence_length`` integers of NumPy dtype ``id_type``.
      Positions restart at 0 in each segment. Entries after ``n_tokens`` are padded with the EOS
      token and position 0.
    - ``cu_seqlens``: cumulative segment lengths starting at 0, for variable-length attention.
    - ``doc_ids`` and ``doc_offsets``: each segment's source, so documents can be reconstructed.

    Longer documents are split into full sequences plus a remainder. Null or empty text yields only
    the EOS token, and duplicate rows are each packed. Segments are hash-partitioned into shards of
    about ``shard_bytes`` of text, each packed by one task; the result is independent of the input
    partitioning. Ties in length are broken by id and offset. Other columns are ignored, and empty
    input returns no rows.
    """
    if sequence_length < 1 or shard_bytes < 1:
        raise ValueError("sequence_length and shard_bytes must be positive")
    if eos_token.encode() not in tokenizer.vocabulary.specials:
        raise ValueError(f"{eos_token} is not a special token of the tokenizer")
    eos_id = tokenizer.vocabulary.specials[eos_token.encode()]
    id_type = (
        "<u2" if max(tokenizer.vocabulary.size, sequence_length) <= 2**16 else "<u4"
    )
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text(col("text")).alias("text")
    )
    n_shards = (
        texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // shard_bytes + 1

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_ids in tokenizer.encode_batch(batch["text"]):
                yield _split_into_segments(
                    doc_ids[: len(token_ids)],
                    token_ids,
                    eos_id,
                    sequence_length,
                    id_type,
                )
                doc_ids = doc_ids[len(token_ids) :]

    def pack_segments(segments: pa.Table) -> pa.Table:
        return _pack_shard(segments, eos_id, sequence_length, id_type)

    shard_id = pmod(xxhash64("doc_id", "doc_offset", "ids"), lit(n_shards))
    return (
        texts.mapInArrow(tokenize_and_split, "doc_id long, doc_offset long, ids binary")
        .withColumn("shard", shard_id.cast("int"))
        .repartitionById(
            min(n_shards, get_shuffle_partitions(docs.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(pack_segments, SEQUENCES_SCHEMA)
    )


def write_sequences(sequences: DataFrame, output_dir: str) -> DataFrame:
    """Write packed sequences as Parquet to a new directory and return a DataFrame over it."""
    sequences.write.option("parquet.enable.dictionary", "false").parquet(
        output_dir, compression="zstd"
    )
    return sequences.sparkSession.read.schema(SEQUENCES_SCHEMA).parquet(output_dir)


def write_matrices(sequences: DataFrame, output_dir: str) -> DataFrame:
    """Write each shard as memory-mappable ``.npy`` files for training and return the manifest.

    ``SHARD.input_ids.npy`` and ``SHARD.position_ids.npy`` have one row per sequence. The rows'
    ``cu_seqlens`` are concatenated in one file, and ``cu_bounds`` holds each row's offset into it.

    The directory must not exist, and PyArrow must be able to reach its file system from every
    executor. Files are written under a temporary name and renamed when complete, so task retries
    are idempotent.
    """
    spark = sequences.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    files.make_folder(spark, output_dir)
    output_uri = files.qualify_path(spark, output_dir)

    def write_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row").combine_chunks()
        shard_id = shard["shard"][0].as_py()
        id_type = shard["id_type"][0].as_py()
        cu_seqlens = shard["cu_seqlens"].chunk(0)
        arrays = {
            name: flatten_bytes(shard[name].chunk(0))[0]
            .view(id_type)
            .reshape(len(shard), -1)
            for name in ("input_ids", "position_ids")
        } | {
            "cu_seqlens": cu_seqlens.flatten(),
            "cu_bounds": lengths_to_offsets(cu_seqlens.value_lengths().to_numpy()),
        }
        file_system, root = fs.FileSystem.from_uri(output_uri.removeprefix("file:"))
        file_names = [f"{shard_id:06d}.{name}.npy" for name in arrays]
        for name, array in zip(file_names, arrays.values()):
            temp_path = f"{root}/_{name}-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                np.save(stream, np.asarray(array))
            file_system.move(temp_path, f"{root}/{name}")
        counts = {"n_sequences": [len(shard)], "n_tokens": [pc.sum(shard["n_tokens"])]}
        return pa.table({"shard": shard["shard"][:1], **counts, "files": [file_names]})

    manifest_path = f"{output_uri}/manifest.parquet"
    sequences.groupBy("shard").applyInArrow(write_shard, MANIFEST_SCHEMA).write.parquet(
        manifest_path
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)


class _CapacitySegmentTree:
    """A max segment tree that indexes partially filled rows by remaining capacity."""

    def __init__(self, capacity: int):
        self.n_leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.n_leaves)
        self.rows = defaultdict(list)

    def put(self, row_id: int, remaining: int) -> None:
        self.rows[remaining].append(row_id)
        self._note(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit row and return its id and remaining capacity, or None if none fits."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.n_leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        remaining = node - self.n_leaves
        row_id = self.rows[remaining].pop()
        self._note(remaining)
        return row_id, remaining

    def _note(self, remaining: int) -> None:
        node = self.n_leaves + remaining
        self.largest[node] = remaining if self.rows[remaining] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each positive length, in order, to the fullest row it fits in, or to a new row."""
    tree = _CapacitySegmentTree(capacity)
    n_rows = 0
    row_ids = []
    for length in lengths:
        row_id, remaining = tree.take_tightest(length) or (n_rows, capacity)
        n_rows = max(n_rows, row_id + 1)
        if remaining > length:
            tree.put(row_id, remaining - length)
        row_ids.append(row_id)
    return row_ids


def _split_into_segments(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_id: int, capacity: int, id_type: str
) -> pa.RecordBatch:
    lengths = token_ids.value_lengths().to_numpy()
    flat_ids = np.insert(
        token_ids.flatten().to_numpy().astype(id_type), np.cumsum(lengths), eos_id
    )
    n_segments = lengths // capacity + 1
    doc_indices = np.repeat(np.arange(len(token_ids)), n_segments)
    offsets = capacity * expand_spans(0, n_segments)
    bounds = np.append(
        lengths_to_offsets(lengths + 1)[doc_indices] + offsets, flat_ids.size
    )
    segments = to_binary_array(flat_ids, bounds).cast(pa.binary())
    return pa.record_batch(
        {"doc_id": doc_ids.take(doc_indices), "doc_offset": offsets, "ids": segments}
    )


def _pack_shard(
    segments: pa.Table, eos_id: int, capacity: int, id_type: str
) -> pa.Table:
    itemsize = np.dtype(id_type).itemsize
    segments = segments.append_column(
        "length", pc.divide(pc.binary_length(segments["ids"]), itemsize)
    )
    tiebreakers = [(name, "ascending") for name in ("doc_id", "doc_offset", "ids")]
    sorted_indices = pc.sort_indices(
        segments, [("length", "descending"), *tiebreakers]
    ).to_numpy()
    row_ids = np.array(
        pack_best_fit(segments["length"].take(sorted_indices).to_pylist(), capacity)
    )
    segments = segments.take(
        sorted_indices[np.argsort(row_ids, kind="stable")]
    ).combine_chunks()

    lengths = segments["length"].to_numpy()
    segments_per_row = np.bincount(row_ids)
    row_bounds = lengths_to_offsets(segments_per_row)
    offsets = lengths_to_offsets(lengths)
    n_tokens = np.diff(offsets[row_bounds])
    token_mask = np.arange(capacity) < n_tokens[:, None]

    def pad_sequences(values: np.ndarray, pad_value: int) -> pa.Array:
        matrix = np.full(token_mask.shape, pad_value, id_type)
        matrix[token_mask] = values
        return to_binary_array(
            matrix.ravel(), capacity * np.arange(len(matrix) + 1)
        ).cast(pa.binary())

    token_ids = flatten_bytes(segments["ids"].chunk(0))[0].view(id_type)
    positions = np.arange(capacity, dtype=id_type)
    row_starts = row_bounds[:-1]
    cu_seqlens = offsets[expand_spans(row_starts, segments_per_row + 1)] - offsets[
        row_starts
    ].repeat(segments_per_row + 1)
    return pa.table(
        {
            "shard": pa.repeat(segments["shard"][0], segments_per_row.size),
            "row": np.arange(segments_per_row.size, dtype=np.int32),
            "n_tokens": n_tokens.astype(np.int32),
            "id_type": pa.repeat(id_type, segments_per_row.size),
            "input_ids": pad_sequences(token_ids, eos_id),
            "position_ids": pad_sequences(
                np.concatenate([positions[:n] for n in lengths]), 0
            ),
            "cu_seqlens": pa.ListArray.from_arrays(
                lengths_to_offsets(segments_per_row + 1), cu_seqlens.astype(np.int32)
            ),
            "doc_ids": pa.ListArray.from_arrays(
                row_bounds, segments["doc_id"].chunk(0)
            ),
            "doc_offsets": pa.ListArray.from_arrays(
                row_bounds, segments["doc_offset"].chunk(0)
            ),
        }
    )
