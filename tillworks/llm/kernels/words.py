"""NumPy kernels that split text batches into words and compute 64-bit word and n-gram hashes."""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.kernels import runs

CHUNK_BYTES = 1 << 20

# The odd multiplier of the rolling hash: the golden ratio as a 64-bit fraction.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_BYTES_PER_ROW = 128
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of texts or lists, each about ``chunk_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = runs.run_offsets(
        np.asarray(length_fn(values).fill_null(0)) + _BYTES_PER_ROW
    )[:-1]
    chunk_starts, _ = runs.find_runs(offsets // chunk_size)
    return (slice(*pair) for pair in pairwise([*chunk_starts.tolist(), len(values)]))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def to_code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 ``data`` to code point offsets."""
    return byte_offsets - np.searchsorted(np.flatnonzero(data >> 6 == 2), byte_offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def ngram_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a rolling hash of ``lengths`` words from each start. Cost is independent of length."""
    powers = np.cumprod(np.full(len(hashes), HASH_BASE))
    inverses = np.cumprod(
        np.full(len(hashes), pow(int(HASH_BASE), -1, 1 << 64), dtype=np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    )


class Words:
    """The words in a batch of texts, indexed consecutively, as byte ranges ``starts`` to ``ends``.

    Text ``i`` has ``counts[i]`` words, starting at word index ``firsts[i]``.
    """

    def __init__(self, data: np.ndarray, text_bounds: np.ndarray, in_word: np.ndarray):
        continues_word = np.zeros(len(data) + 1, dtype=bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_bounds] = False
        self.data = data
        self.text_bounds = text_bounds
        self._in_word = in_word
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.firsts)

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split the texts on ASCII whitespace."""
        data, text_bounds = text_bytes(texts)
        return cls(data, text_bounds, (data != 32) & ((data < 9) | (data > 13)))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word's bytes that is deterministic across tasks."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * HASH_BASE
        pending = np.arange(len(self))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending:
            digest = blake2b(self.data[self.starts[i] : self.ends[i]], digest_size=8)
            hashes[i] = int.from_bytes(digest.digest())
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based, collision-free ids."""
        words = to_texts(
            self.data[self._in_word], runs.run_offsets(self.ends - self.starts)
        )
        return np.asarray(words.dictionary_encode().indices).astype(np.int64)
