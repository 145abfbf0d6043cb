"""BPE kernels for chunked text: encode leaf chunks, merge their token ids pairwise, and decode."""

import unicodedata
from array import array
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillworks.llm.kernels import runs
from tillworks.llm.kernels.words import text_bytes, to_texts

# Characters first re-encoded on each side of a chunk boundary, unless a special token is longer.
INITIAL_WINDOW_RADIUS = 64
MIN_MATCHING_TOKENS = 4

# Both cache limits bound task memory: in scripts without spaces, a piece can span the whole text.
_REMEMBERED_PIECES = 400_000
_REMEMBERED_CHARS = 24
_PIECES_PER_CALL = 256
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_PROBE_TEXT = (
    "  It's 12 345 , said  the\n\n man \t of the é  hour. So:\nA.b,c;\n/d!\nE? "
)


class EncodedSpan(NamedTuple):
    """A span of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def halves(leaf_chars: int, texts: pa.Array) -> pa.Array:
    """Recursively bisect texts into leaves of at most ``leaf_chars``, ignoring word boundaries."""

    def bisect(text: str) -> list[str]:
        middle = len(text) // 2
        return (
            [text]
            if len(text) <= leaf_chars
            else bisect(text[:middle]) + bisect(text[middle:])
        )

    return pa.array(map(bisect, texts.to_pylist()), pa.list_(pa.string()))


class Codec:
    """A tokenizer loaded from JSON that does not truncate, pad or add special tokens."""

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._first_reach = max(
            [INITIAL_WINDOW_RADIUS, *(len(token.content) for token in added_tokens)]
        )
        self._pieces: dict[str, bytes] = {}
        self._spellings: pa.Array | None = None
        probe_ids = self._encode_by_pieces(pa.array([_PROBE_TEXT])).values
        self._breaks_at_cuts = (
            self._tokenizer.pre_tokenizer is not None
            and not any(
                token.lstrip or token.rstrip or _may_split_token(token.content)
                for token in added_tokens
            )
            and np.array_equal(probe_ids, self._ids(_PROBE_TEXT))
        )

    def __reduce__(self):
        return Codec, (self._definition,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._breaks_at_cuts:
            return self._encode_by_pieces(texts)
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def concatenate(self, leaf_lists: pa.Array) -> pa.ListArray:
        """Merge each text's ordered leaves (``text`` and ``ids``) into its full token id list."""
        span_lists = (
            [
                EncodedSpan(leaf["text"].as_py(), np.asarray(leaf["ids"].values))
                for leaf in leaves
            ]
            for leaves in leaf_lists
        )
        return pa.array(
            [self._join_all(spans).ids for spans in span_lists], pa.list_(pa.int32())
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, keeping special tokens and skipping unknown ids."""
        ids, vocab_size = np.asarray(id_lists.flatten().fill_null(-1)), len(
            self._all_spellings()
        )
        in_vocab = (ids >= 0) & (ids < vocab_size)
        offsets = runs.run_offsets(
            np.asarray(pc.list_value_length(id_lists).fill_null(0))
        )
        offsets, ids = (
            offsets - np.searchsorted(np.flatnonzero(~in_vocab), offsets),
            ids[in_vocab],
        )
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._spellings.take(ids)), " "
            )
        sequences = (seq.tolist() for seq in np.split(ids, offsets[1:-1]))
        return pa.array(
            [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ]
        )

    def results(self, id_lists: pa.Array, include_text: bool) -> pa.StructArray:
        """Return structs of ``token_ids`` and, optionally, the decoded ``text``."""
        fields = {"token_ids": id_lists} | (
            {"text": self.decode(id_lists)} if include_text else {}
        )
        return pa.record_batch(fields).to_struct_array()

    def _all_spellings(self) -> pa.Array:
        if self._spellings is None:
            ids = range(self._tokenizer.get_vocab_size())
            self._spellings = pa.array(
                map(self._tokenizer.id_to_token, ids), pa.string()
            )
        return self._spellings

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int32
        )

    def _encode_by_pieces(self, texts: pa.Array) -> pa.ListArray:
        """Split the texts at safe token boundaries and encode each distinct piece once."""
        data, text_offsets = text_bytes(texts)
        split_points = _find_split_points(data, text_offsets)
        pieces = to_texts(data, split_points).dictionary_encode()
        ids = self._piece_ids(pieces.dictionary.to_numpy(False).tolist()).take(
            pieces.indices
        )
        offsets = ids.offsets.take(np.searchsorted(split_points, text_offsets))
        return pa.ListArray.from_arrays(offsets, ids.values)

    def _piece_ids(self, pieces: list[str]) -> pa.ListArray:
        cache = self._pieces
        packed = list(map(cache.get, pieces))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._packed_ids([pieces[i] for i in cache_misses])
        ):
            packed[i] = ids
            # Frequent pieces appear early, so stop inserting once the cache is full.
            if len(cache) < _REMEMBERED_PIECES and len(pieces[i]) <= _REMEMBERED_CHARS:
                cache[pieces[i]] = ids
        offsets = runs.run_offsets(
            np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _packed_ids(self, pieces: list[str]) -> Iterator[bytes]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = array("i", encoding.ids).tobytes()
            offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            yield from (ids[lo:hi] for lo, hi in pairwise(offsets))

    def _join_all(self, leaves: list[EncodedSpan]) -> EncodedSpan:
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self._join_all(leaves[:middle]), self._join_all(leaves[middle:])
        )

    def _join(self, left: EncodedSpan, right: EncodedSpan) -> EncodedSpan:
        """Re-encode a window around the boundary, doubling it until it aligns with both spans."""
        text = left.text + right.text
        boundary = len(left.text)
        radius = self._first_reach
        while True:
            start = _skip_combining_marks(text, boundary - radius, -1)
            end = _skip_combining_marks(text, boundary + radius, 1)
            window = self._ids(text[start:end])
            left_sync = right_sync = (0, 0)
            if start > 0:
                left_sync = _find_sync_point(
                    left.ids, self._ids(text[start:boundary]), window
                )
            if end < len(text):
                right_sync = _find_sync_point(
                    right.ids[::-1], self._ids(text[boundary:end])[::-1], window[::-1]
                )
            if left_sync and right_sync and left_sync[1] + right_sync[1] <= len(window):
                middle = window[left_sync[1] : len(window) - right_sync[1]]
                ids = [
                    left.ids[: left_sync[0]],
                    middle,
                    right.ids[len(right.ids) - right_sync[0] :],
                ]
                return EncodedSpan(text, np.concatenate(ids))
            radius *= 2


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where pieces start. Smaller pieces are more likely to repeat.

    A piece starts at a space adjacent to visible ASCII, at punctuation that follows a letter, and
    after a newline between visible ASCII characters.
    """
    is_visible = (data > 32) & (data < 127)
    is_split = np.zeros(len(data) + 1, dtype=bool)
    is_letter = (data | 32 >= ord("a")) & (data | 32 <= ord("z"))
    is_split[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_split[1:-1] |= is_letter[:-1] & _IS_PUNCTUATION[data[1:]]
    is_split[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _may_split_token(token: str) -> bool:
    """Return whether a split point could fall inside a special token."""
    return not set(token).isdisjoint(f" \n{_PUNCTUATION}")


def _skip_combining_marks(text: str, position: int, step: int) -> int:
    """Move past a run of combining marks, since normalisation may reorder the entire run."""
    while 0 < position < len(text) and unicodedata.category(text[position]).startswith(
        "M"
    ):
        position += step
    return min(max(position, 0), len(text))


def _find_sync_point(
    span_ids: np.ndarray, tail_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return the offsets at which ``span_ids`` and ``window_ids`` align, or None if they do not.

    ``tail_ids`` encodes only the text shared by the span and the window. It starts with the window
    and ends with the span, so it aligns the two without needing character offsets.
    """
    length = min(len(tail_ids), len(window_ids))
    prefix_len = int(
        np.argmin(np.append(tail_ids[:length] == window_ids[:length], False))
    )
    overlap = tail_ids[prefix_len - MIN_MATCHING_TOKENS :]
    if prefix_len < MIN_MATCHING_TOKENS or not np.array_equal(
        span_ids[-len(overlap) :], overlap
    ):
        return None
    return len(span_ids) - len(tail_ids) + prefix_len, prefix_len
