"""Batch kernels for passage deduplication: anchoring, extraction, matching and removal.

A passage is a ``text`` that starts at word ``offset`` of the document identified by ``doc_id`` and
``fingerprint``. ``start`` and ``end`` are window or word offsets from the start of the document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.kernels import runs
from tillworks.llm.kernels.fm_index import FmIndex
from tillworks.llm.kernels.words import (
    CHUNK_BYTES,
    Words,
    chunk_slices,
    ngram_hashes,
    to_texts,
)

# Windows per document block. Passages are split at block boundaries to bound their length.
BLOCK_WINDOWS = 1024
SHARD_BYTES = 2 << 20

DOCUMENT_KEYS = ["doc_id", "fingerprint"]
PASSAGE_KEYS = [*DOCUMENT_KEYS, "offset"]
ROUTING_COLUMNS = ["home", "salts", "indexed"]

Batches = Iterator[pa.RecordBatch]


def anchor_windows(window: int, anchor_words: int, batches: Batches) -> Batches:
    """Yield one row per run of windows with the same ``anchor`` (minimum n-gram hash).

    The anchor depends only on a window's words, so identical windows have the same anchor.
    """
    for rows in _split_batches(batches):
        words = Words.of(rows["text"])
        counts = np.maximum(words.counts - window + 1, 0)
        ngrams = ngram_hashes(
            words.hashes(), np.arange(len(words) - anchor_words + 1), anchor_words
        )
        minimizers = _sliding_minimum(ngrams.view(np.int64), window - anchor_words + 1)
        anchors = minimizers[runs.concat_ranges(words.firsts[:-1], counts)]
        row_idx = runs.owners(counts)
        pos = runs.concat_ranges(np.asarray(rows["offset"]), counts)
        first, last = runs.find_runs(row_idx, anchors, pos // BLOCK_WINDOWS)
        keys = rows.select(PASSAGE_KEYS).take(row_idx[first])
        yield _with_columns(
            keys, anchor=anchors[first], start=pos[first], end=pos[last] + 1
        )


def cut_passages(window: int, batches: Batches) -> Batches:
    """Extract the text of each row's sorted ``stretches``.

    Adjacent spans in the same block are merged if their routing columns are equal.
    """
    for rows in _split_batches(batches):
        words, (row_idx, spans) = Words.of(rows["text"]), _unnest(rows["stretches"])
        starts, ends = spans["start"], spans["end"]
        run_ids = np.cumsum(starts != np.roll(ends, 1))
        routing = {name: spans[name] for name in ROUTING_COLUMNS}
        first, last = runs.find_runs(
            row_idx, run_ids, starts // BLOCK_WINDOWS, *routing.values()
        )
        base_offsets = (words.firsts[:-1] - np.asarray(rows["offset"]))[row_idx[first]]
        byte_starts = words.starts[base_offsets + starts[first]]
        byte_ends = words.ends[base_offsets + ends[last] + window - 2]
        texts = [
            words.data[start:end].tobytes()
            for start, end in zip(byte_starts, byte_ends)
        ]
        yield _with_columns(
            rows.select(DOCUMENT_KEYS).take(row_idx[first]),
            offset=starts[first],
            text=pa.array(texts, pa.binary()).view(pa.string()),
            **{name: values[first] for name, values in routing.items()},
        )


def match_passages(window: int, batches: Batches) -> Batches:
    """Yield spans of at least ``window`` words that also occur in a document with a smaller id.

    Rows must be sorted by ``home`` and ``doc_id``, and are processed one shard at a time. If a
    ``home`` group continues into the next shard, its indexed passages are carried over.
    """
    carryover = []
    for shard in _split_batches(batches, SHARD_BYTES):
        rows = pa.concat_batches([*carryover, shard])
        group_keys = np.asarray(rows["home"])
        is_indexable = np.asarray(rows["indexed"])
        carryover = [rows.filter(is_indexable & (group_keys == group_keys[-1]))]
        ranks = np.unique(np.asarray(rows["doc_id"]), return_inverse=True)[1]
        first, last = runs.find_runs(group_keys)
        group = runs.owners(last - first + 1)
        is_new = np.arange(len(rows)) >= len(rows) - len(shard)
        streamed = np.flatnonzero(is_new & (ranks > ranks[first][group]))
        indexed = _oldest_copies(
            rows["text"], ranks, is_indexable & (ranks < ranks[last][group])
        )
        if len(streamed) and len(indexed):
            yield _match_shard(window, rows, ranks, indexed, streamed)


def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove the words in each text's spans, along with their trailing whitespace."""
    words, (row_idx, span) = Words.of(texts), _unnest(spans)
    base_offsets = words.firsts[row_idx]
    removed = np.flatnonzero(
        runs.coverage_mask(
            len(words), base_offsets + span["start"], base_offsets + span["end"]
        )
    )
    text_idx = runs.owners(words.counts)[removed]
    next_starts = np.append(words.starts, len(words.data))[removed + 1]
    sizes = (
        np.minimum(next_starts, words.text_bounds[text_idx + 1]) - words.starts[removed]
    )
    data = np.delete(words.data, runs.concat_ranges(words.starts[removed], sizes))
    bounds = words.text_bounds - runs.run_offsets(
        np.bincount(text_idx, sizes, len(texts))
    )
    columns = [
        to_texts(data, bounds),
        words.counts,
        np.bincount(text_idx, minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _match_shard(
    window: int,
    rows: pa.RecordBatch,
    ranks: np.ndarray,
    indexed: np.ndarray,
    streamed: np.ndarray,
) -> pa.RecordBatch:
    words = Words.of(rows["text"])
    word_ids = words.numbers()

    def select_passages(
        indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = words.counts[indices]
        return (
            word_ids[runs.concat_ranges(words.firsts[indices], counts)],
            counts,
            ranks[indices],
        )

    index = FmIndex(*select_passages(indexed), alphabet=int(word_ids.max()) + 1)
    hits = np.flatnonzero(
        index.matching_statistics(*select_passages(streamed), window) >= window
    )
    counts = words.counts[streamed]
    row_idx = np.repeat(streamed, counts)[hits]
    pos = runs.concat_ranges(np.asarray(rows["offset"])[streamed], counts)[hits]
    first, last = runs.find_runs(row_idx, pos - np.arange(len(pos)))
    keys = rows.select(DOCUMENT_KEYS).take(row_idx[first])
    return _with_columns(keys, start=pos[first], end=pos[last] + window)


def _oldest_copies(texts: pa.Array, ranks: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the index of the lowest-ranked row per distinct text, among rows in ``mask``."""
    by_rank = np.flatnonzero(mask)[np.argsort(ranks[mask])]
    content_ids = np.asarray(texts.dictionary_encode().indices)
    return by_rank[np.unique(content_ids[by_rank], return_index=True)[1]]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_batches(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], chunk_bytes)
    )


def _unnest(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into parent row indices and field arrays keyed by name."""
    records = pa.RecordBatch.from_struct_array(pc.list_flatten(lists))
    row_idx = runs.owners(np.asarray(pc.list_value_length(lists).fill_null(0)))
    return row_idx, {name: np.asarray(records[name]) for name in records.schema.names}


def _with_columns(rows: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(rows.schema.names, rows.columns)) | columns)
