"""Sharded counting of hashed n-grams, and language model scoring from those counts.

Keys and counts are shuffled as packed bytes, since one row per key would dominate the cost.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.kernels import runs
from tillworks.llm.kernels.bloom import CountEncoding, assign_shards
from tillworks.llm.kernels.words import HASH_BASE, Words, chunk_slices, mix64

# Added to every token's count so that unseen tokens have a non-zero probability.
PSEUDO_COUNT = 0.5

_END_MARKER = np.uint64(1)
_MAX_BUFFERED_KEYS = 1 << 21

Batches = Iterator[pa.RecordBatch]
CountLookup = Callable[[np.ndarray], np.ndarray]


class CountAccumulator:
    """Sums counts by key, merging once the buffer exceeds both its limit and the merged size."""

    def __init__(self):
        self._keys = [np.empty(0, np.uint64)]
        self._counts = [np.empty(0, np.int64)]
        self._unmerged = 0

    def add(self, keys: bytes, counts: bytes) -> None:
        """Buffer packed keys and their packed counts."""
        self._keys.append(np.frombuffer(keys, np.uint64))
        self._counts.append(np.frombuffer(counts, np.uint32))
        self._unmerged += len(self._keys[-1]) + 32
        if self._unmerged > max(_MAX_BUFFERED_KEYS, len(self._keys[0])):
            self.merged()

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the buffer and return the sorted, distinct keys and their total counts."""
        keys = np.concatenate(self._keys)
        order = np.argsort(keys)
        run_starts, _ = runs.find_runs(keys := keys[order])
        counts = np.add.reduceat(np.concatenate(self._counts)[order], run_starts)
        self._keys, self._counts, self._unmerged = [keys[run_starts]], [counts], 0
        return self._keys[0], counts


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating n-gram models up to ``order`` with lower-order models.

    For a context seen ``c`` times, the lower-order model has the weight of ``prior + share * c``
    observations. This is the two-stage smoothing of Zhai and Lafferty 2002.
    """

    order: int = 2
    prior: float = 100.0
    share: float = 0.5

    def __post_init__(self):
        if self.order < 1 or self.prior <= 0 or self.share < 0:
            raise ValueError("order and prior must be positive, and share not negative")


def count_grams(order: int, shards: int, batches: Batches) -> Batches:
    """Yield partial counts of n-grams up to ``order`` by shard; ``are_tokens`` flags unigrams."""
    buffers = [[] for _ in range(order)]
    n_buffered = 0
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            lengths, ngrams = _extract_ngrams(batch["text"][rows], order)
            for buffer, (keys, is_valid) in zip(buffers, ngrams):
                buffer.append(keys[is_valid])
            if (n_buffered := n_buffered + order * lengths.sum()) >= _MAX_BUFFERED_KEYS:
                yield from _partial_counts(buffers, shards)
                buffers = [[] for _ in range(order)]
                n_buffered = 0
    if n_buffered:
        yield from _partial_counts(buffers, shards)


def build_shard(coding: CountEncoding, batches: Batches) -> Batches:
    """Build one shard of the Bloom filter, along with its exact unigram counts."""
    unigrams = CountAccumulator()
    higher_order = CountAccumulator()
    for batch in batches:
        for row in batch.to_pylist():
            (unigrams if row["are_tokens"] else higher_order).add(
                row["keys"], row["counts"]
            )
    (token_keys, token_counts), (keys, counts) = (
        unigrams.merged(),
        higher_order.merged(),
    )
    bits = coding.build(np.append(token_keys, keys), np.append(token_counts, counts))
    columns = [
        batch["shard"][:1],
        [bits.tobytes()],
        [token_keys.view(np.int64)],
        [token_counts],
    ]
    yield pa.record_batch(columns, ["shard", "bits", "tokens", "counts"])


def ask_shards(order: int, shards: int, bundle: pa.Table) -> pa.Table:
    """Build one lookup request per shard for the distinct n-gram keys in a bundle of texts."""
    _, ngrams = _extract_ngrams(bundle["text"], order)
    keys = np.sort(np.concatenate([keys for keys, _ in ngrams]))
    requests = _pack_by_shard(shards, keys=keys[runs.find_runs(keys)[0]])
    return pa.table(
        {"bundle": pa.repeat(bundle["bundle"][0], len(requests["shard"])), **requests}
    )


def answer_requests(coding: CountEncoding, batches: Batches) -> Batches:
    """Look up each request's keys in its shard's Bloom filter.

    A shard's ``bits`` row must directly precede its requests, as only the latest filter is kept.
    """
    shard = bits = None
    for batch in batches:
        responses = []
        for row in batch.to_pylist():
            if row["bits"] is not None:
                shard = row["shard"]
                bits = np.frombuffer(row["bits"], np.uint8)
                continue
            bloom = bits if row["shard"] == shard else np.zeros(1, dtype=np.uint8)
            keys = np.frombuffer(row["keys"], np.uint64)
            responses.append(
                coding.counts(bloom, np.array([0, len(bloom)]), keys).tobytes()
            )
        requests = batch.filter(batch["bits"].is_null()).select(["bundle", "keys"])
        yield requests.append_column("counts", pa.array(responses, pa.binary()))


def make_count_lookup(responses: pa.Table) -> CountLookup:
    """Build a key-to-count lookup function from the output of ``answer_requests``."""
    known_keys = np.frombuffer(b"".join(responses["keys"].to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(responses["counts"].to_pylist()))
    order = np.argsort(known_keys)
    return lambda keys: counts[order[np.searchsorted(known_keys, keys, sorter=order)]]


def score_texts(
    smoothing: Smoothing,
    token_mass: float,
    counts_of: CountLookup,
    frequent: tuple[np.ndarray, np.ndarray],
    rows: pa.RecordBatch | pa.Table,
) -> pa.Table:
    """Return each text's log10 probability (``score``) and unigram statistics.

    The unigram statistics use the exact counts of the ``frequent`` tokens.
    """
    lengths, ngrams = _extract_ngrams(rows["text"], smoothing.order)
    text_idx = runs.owners(lengths)
    n_texts = len(lengths)
    tokens, token_idx = np.unique(ngrams[0][0], return_inverse=True)
    counts = counts_of(tokens)[token_idx]
    probs = np.minimum((counts + PSEUDO_COUNT) / token_mass, 1)
    for keys, is_valid in ngrams[1:]:
        distinct, ngram_idx = np.unique(keys, return_inverse=True)
        context_counts = np.roll(counts, 1) * is_valid
        # An n-gram cannot outnumber its prefix or suffix; capping reduces Bloom false positives.
        counts = np.minimum(
            counts_of(distinct)[ngram_idx], np.minimum(context_counts, counts)
        )
        weight = smoothing.prior + smoothing.share * context_counts
        probs = (counts + weight * probs) / (context_counts + weight)

    frequent_keys, frequent_counts = frequent
    positions = np.searchsorted(frequent_keys, tokens, side="right") - 1
    exact_counts = (frequent_counts[positions] * (frequent_keys[positions] == tokens))[
        token_idx
    ]
    n_known = np.bincount(text_idx[exact_counts > 0], minlength=n_texts)
    rare_tokens = ngrams[0][0][exact_counts == 0].view(np.int64)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_tokens": lengths,
            "score": np.bincount(text_idx, np.log10(probs), n_texts),
            "n_known": n_known,
            "gain": np.bincount(
                text_idx, np.log10(exact_counts / PSEUDO_COUNT + 1), n_texts
            ),
            "rare": pa.ListArray.from_arrays(
                runs.run_offsets(lengths - n_known), rare_tokens
            ),
        }
    )


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the token count per text and a (hashes, validity mask) pair per n-gram order.

    One n-gram ends at each token, and it is valid if it fits within its text. The previous
    text's end marker serves as the start marker.
    """
    words = Words.of(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes(), words.firsts[1:], _END_MARKER)
    positions = runs.concat_ranges(0, words.counts + 1)
    ngrams = [tokens]
    while len(ngrams) < order:
        ngrams.append(mix64(np.roll(ngrams[-1], 1) * HASH_BASE + tokens))
    return words.counts + 1, [
        (keys, positions >= n - 2) for n, keys in enumerate(ngrams, 1)
    ]


def _partial_counts(buffers: list[list[np.ndarray]], shards: int) -> Batches:
    for n, buffer in enumerate(buffers, 1):
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        packed = _pack_by_shard(shards, keys=keys, counts=counts.astype(np.uint32))
        yield pa.record_batch(
            {**packed, "are_tokens": np.full(len(packed["shard"]), n == 1)}
        )


def _pack_by_shard(shards: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack each column into one binary value per shard. Input must be sorted by ``keys``."""
    shard_ids = assign_shards(columns["keys"], shards)
    firsts, lasts = runs.find_runs(shard_ids)
    return {"shard": pa.array(shard_ids[firsts])} | {
        name: pa.array(
            [values[i : j + 1].tobytes() for i, j in zip(firsts, lasts)], pa.binary()
        )
        for name, values in columns.items()
    }
