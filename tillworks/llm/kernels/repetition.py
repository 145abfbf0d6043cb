"""Per-text repetition metrics based on duplicate lines and word n-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.kernels import runs
from tillworks.llm.kernels.words import HASH_BASE, Words, to_code_point_offsets, mix64

SYMBOLS = b"#*$%&|<>"
PHRASE_LENGTHS = (2, 3, 4)
PASSAGE_LENGTHS = (5, 6, 7, 8, 9, 10)
MIN_PHRASE_COUNT = 3

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
    *(f"top_{n}gram_chars" for n in PHRASE_LENGTHS),
    *(f"dup_{n}gram_chars" for n in PASSAGE_LENGTHS),
)


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the ``METRICS`` for each text."""
    words = Words.of(texts)
    starts, ends = to_code_point_offsets(
        words.data, np.stack([words.starts, words.ends])
    )
    chars_before = runs.run_offsets(ends - starts)
    symbol_offsets = np.flatnonzero(
        np.logical_or.reduce([words.data == byte for byte in SYMBOLS])
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(chars_before[words.firsts]),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_bounds)),
        **_line_metrics(texts, words, chars_before),
        **_ngram_metrics(words, chars_before),
    }
    return pa.StructArray.from_arrays(
        [metrics[name].astype(np.int64) for name in METRICS], METRICS
    )


def _line_metrics(texts: pa.Array, words: Words, chars_before: np.ndarray) -> dict:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.list_flatten(line_lists)
    text_idx = np.asarray(pc.list_parent_indices(line_lists))
    # Every line except the last in each text is followed by a newline.
    line_starts = (
        runs.run_offsets(np.asarray(pc.binary_length(lines)) + 1)[:-1] - text_idx
    )
    first_words = np.append(np.searchsorted(words.starts, line_starts), len(words))
    chars = np.diff(chars_before[first_words])
    content_ids = np.asarray(lines.dictionary_encode().indices)
    is_dup = chars > 0
    is_dup[np.unique(text_idx * len(lines) + content_ids, return_index=True)[1]] = False
    weights = {
        "n_lines": chars > 0,
        "n_dup_lines": is_dup,
        "dup_line_chars": chars * is_dup,
    }
    return {
        name: np.bincount(text_idx, weight, len(texts))
        for name, weight in weights.items()
    }


def _ngram_metrics(words: Words, chars_before: np.ndarray) -> dict:
    text_idx = runs.owners(words.counts)
    n_texts = len(words.counts)
    metrics = {}
    for n, starts, occurrences in _find_repeated_ngrams(words, text_idx):
        if n in PHRASE_LENGTHS:
            chars = (chars_before[starts + n] - chars_before[starts]) * occurrences
            metrics[f"top_{n}gram_chars"] = max_chars = np.zeros(
                n_texts, dtype=np.int64
            )
            np.maximum.at(
                max_chars, text_idx[starts], chars * (occurrences >= MIN_PHRASE_COUNT)
            )
            continue
        # Truncate each n-gram at the start of the next so overlapping words are counted once.
        ends = np.minimum(starts + n, np.append(starts[1:], len(words)))
        chars = chars_before[ends] - chars_before[starts]
        metrics[f"dup_{n}gram_chars"] = np.bincount(text_idx[starts], chars, n_texts)
        if n == PASSAGE_LENGTHS[0]:
            metrics["n_repeat_words"] = np.bincount(
                text_idx[starts], ends - starts, n_texts
            )
    return metrics


def _find_repeated_ngrams(
    words: Words, text_idx: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start positions, occurrence counts) for the n-grams repeated within a text.

    The rolling hash is extended by one word per iteration. A repeated n-gram must have a repeated
    prefix, so few candidates remain after the first iteration.
    """
    hashes = words.hashes()
    text_ends = words.firsts[1:][text_idx]
    starts = np.arange(len(words))
    rolling_hashes = hashes + mix64(text_idx.astype(np.uint64))
    for n in range(2, PASSAGE_LENGTHS[-1] + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = rolling_hashes[in_bounds] * HASH_BASE + hashes[starts + n - 1]
        _, ngram_idx, counts = np.unique(
            rolling_hashes, return_inverse=True, return_counts=True
        )
        repeated = np.flatnonzero(counts[ngram_idx] > 1)
        starts = starts[repeated]
        rolling_hashes = rolling_hashes[repeated]
        yield n, starts, counts[ngram_idx[repeated]]
