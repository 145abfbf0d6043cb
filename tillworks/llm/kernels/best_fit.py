"""Tokenise a stream of documents and pack them into fixed-length rows, one shard at a time."""

import base64
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext

from tillworks.kernels.arrays import to_blobs
from tillworks.llm.kernels import runs

# Pre-tokenisation regex for GPT-2 style byte-level vocabularies.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex engine overflows its stack on words much longer than this.
_CHARS_PER_CALL = 50_000
_ROWS_PER_BATCH = 256


class CapacityTree:
    """Segment tree that indexes partially filled rows by remaining capacity."""

    def __init__(self, length: int):
        self._first_leaf = 1 << length.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._rows = defaultdict(list)

    def add(self, row: int, capacity: int) -> None:
        """Insert a row with the given remaining capacity."""
        self._rows[capacity].append(row)
        self._refresh(capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``size`` and return (row, capacity), or None if none fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < size)
        capacity = node - self._first_leaf
        row = self._rows[capacity].pop()
        self._refresh(capacity)
        return row, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        max_capacity = capacity if self._rows[capacity] else 0
        while node and self._most_room[node] != max_capacity:
            self._most_room[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._most_room[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack items and return their rows and start columns. Ties are placed in input order."""
    tree, num_rows = CapacityTree(length), 0
    rows = np.empty_like(sizes)
    columns = np.empty_like(sizes)
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        row, capacity = tree.take_tightest(size) or (num_rows, length)
        rows[item], columns[item], num_rows = (
            row,
            length - capacity,
            max(num_rows, row + 1),
        )
        if capacity > size:
            tree.add(row, capacity - size)
    return rows, columns


class Packer:
    """Packs documents into rows of ``length`` token ids, using a tiktoken rank file."""

    def __init__(self, rank_file: str, length: int, shard_tokens: int):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._length = length
        self._shard_tokens = shard_tokens
        self.end_id = max(self._ranks.values()) + 1
        self.item_type = np.dtype(
            "<u2" if max(self.end_id, length - 1) < 1 << 16 else "<u4"
        )

    def encoding(self) -> tiktoken.Encoding:
        """Build the tokenizer without special tokens, so no text encodes to the EOS token."""
        return tiktoken.Encoding(
            "packing",
            pat_str=WORD_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard = TaskContext.get().partitionId() << 32
        for shard, documents in enumerate(self._shards(batches), first_shard):
            yield from self._pack(shard, *zip(*documents)).to_batches(_ROWS_PER_BATCH)

    def _shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        encoding = self.encoding()
        documents = []
        num_tokens = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                parts = [
                    encoding.encode_to_numpy(part, disallowed_special=())
                    for part in _split_long_text(text.as_py())
                ]
                token_ids = np.concatenate([*parts, [self.end_id]]).astype(
                    self.item_type
                )
                documents.append((doc_id, token_ids))
                if (num_tokens := num_tokens + len(token_ids)) >= self._shard_tokens:
                    yield documents
                    documents, num_tokens = [], 0
        if documents:
            yield documents

    def _pack(self, shard: int, doc_ids: tuple, token_arrays: tuple) -> pa.Table:
        length = self._length
        doc_lengths = np.array([len(ids) for ids in token_arrays])
        chunk_counts = -(-doc_lengths // length)
        doc_indices = runs.owners(chunk_counts)
        offsets = runs.concat_ranges(0, chunk_counts) * length
        sizes = np.minimum(doc_lengths[doc_indices] - offsets, length)
        rows, columns = best_fit_decreasing(sizes, length)

        input_ids = np.full((rows.max() + 1, length), self.end_id, dtype=self.item_type)
        position_ids = np.zeros_like(input_ids)
        positions = np.arange(length, dtype=self.item_type)
        for doc_index, offset, size, row, column in zip(
            doc_indices, offsets, sizes, rows, columns
        ):
            input_ids[row, column : column + size] = token_arrays[doc_index][
                offset : offset + size
            ]
            position_ids[row, column : column + size] = positions[:size]

        order = np.lexsort([columns, rows])
        bounds = runs.run_offsets(np.bincount(rows))
        ends = (columns + sizes)[order].astype(np.int32)
        chunk_doc_ids = pa.array(doc_ids, pa.int64()).take(doc_indices[order])
        cu_seqlens_arrays = bounds + np.arange(len(bounds)), np.insert(
            ends, bounds[:-1], 0
        )
        return pa.table(
            {
                "shard": np.full(len(input_ids), shard),
                "row": np.arange(len(input_ids), dtype=np.int32),
                "length": np.full(len(input_ids), length, dtype=np.int32),
                "n_tokens": ends[bounds[1:] - 1],
                "input_ids": to_blobs(input_ids),
                "position_ids": to_blobs(position_ids),
                "cu_seqlens": pa.ListArray.from_arrays(*cu_seqlens_arrays),
                "doc_ids": pa.ListArray.from_arrays(bounds, chunk_doc_ids),
                "doc_offsets": pa.ListArray.from_arrays(bounds, offsets[order]),
            }
        )


def _split_long_text(text: str) -> Iterator[str]:
    """Split a long text, between a word and a space where possible to preserve tokenisation."""
    start = 0
    while len(text) - start > _CHARS_PER_CALL:
        end = limit = start + _CHARS_PER_CALL
        while (end := text.rfind(" ", start + 1, end)) > 0 and text[end - 1].isspace():
            pass
        end = end if end > 0 else limit
        yield text[start:end]
        start = end
    yield text[start:]
