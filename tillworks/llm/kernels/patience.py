"""Template matching in texts using word-level patience alignment."""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.kernels import runs
from tillworks.llm.kernels.words import Words, to_code_point_offsets, text_bytes

# A match may exceed its template's length by this fraction, plus two words.
MAX_INSERTION_RATIO = 0.25

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

Pairs = list[tuple[int, int]]


def align(text: Sequence, template: Sequence) -> Pairs:
    """Return the (text position, template position) pairs of aligned words in ascending order.

    Words that occur once on each side are the anchors, and their longest increasing subsequence
    is kept. The gaps between them are aligned the same way, as more words are unique within a gap.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, tmpl_gap = gaps.pop()
        if anchors := longest_increasing_subsequence(
            _find_anchors(text, template, text_gap, tmpl_gap)
        ):
            pairs += anchors
            bounds = [
                (text_gap.start - 1, tmpl_gap.start - 1),
                *anchors,
                (text_gap.stop, tmpl_gap.stop),
            ]
            gaps += [
                (range(text_lo + 1, text_hi), range(tmpl_lo + 1, tmpl_hi))
                for (text_lo, tmpl_lo), (text_hi, tmpl_hi) in zip(bounds, bounds[1:])
                if text_lo + 1 < text_hi and tmpl_lo + 1 < tmpl_hi
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Pairs) -> Pairs:
    """Return the longest subsequence of pairs whose second elements strictly increase.

    The pairs must be sorted by their first element.
    """
    tails, tail_nodes = [], []
    for pair in pairs:
        idx = bisect_left(tails, pair[1])
        tails[idx : idx + 1] = [pair[1]]
        tail_nodes[idx : idx + 1] = [(pair, tail_nodes[idx - 1] if idx else None)]
    subsequence = []
    node = tail_nodes[-1] if tail_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    text: Sequence, template: Sequence, text_gap: range, tmpl_gap: range
) -> Pairs:
    """Find candidate anchors within a gap.

    Prefer words that extend an adjacent anchor, then unique words, then the rarest shared word.
    """
    for is_anchored, pairs in (
        (text_gap.start > 0, zip(text_gap, tmpl_gap)),
        (text_gap.stop < len(text), zip(reversed(text_gap), reversed(tmpl_gap))),
    ):
        run = []
        while (
            is_anchored
            and (pair := next(pairs, None))
            and text[pair[0]] == template[pair[1]]
        ):
            run.append(pair)
        if run:
            return sorted(run)
    counts = Counter(
        [
            *text[text_gap.start : text_gap.stop],
            *template[tmpl_gap.start : tmpl_gap.stop],
        ]
    )
    first_tmpl_pos = {template[pos]: pos for pos in reversed(tmpl_gap)}
    common = [
        (pos, first_tmpl_pos[text[pos]])
        for pos in text_gap
        if text[pos] in first_tmpl_pos
    ]
    unique = [pair for pair in common if counts[text[pair[0]]] == 2]
    return unique or sorted(common, key=lambda pair: counts[text[pair[0]]])[:1]


class _Match(NamedTuple):
    aligned: int
    coverage: float
    template: int
    first: int
    last: int


class TemplateScanner:
    """Finds text spans that align with at least ``min_coverage`` of a template."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        words = _tokenize(pa.array([text for _, text in templates], pa.string()))
        if not (templates and words.counts.all() and 0 < min_coverage <= 1):
            raise ValueError(
                "every template needs words, and coverage must lie between 0 and 1"
            )
        self._names = [name for name, _ in templates]
        self._vocabulary, word_ids = np.unique(words.hashes(), return_inverse=True)
        self._templates = [
            ids.tolist() for ids in np.split(word_ids, words.firsts[1:-1])
        ]
        vocab_size = len(self._vocabulary)
        self._bags = np.stack(
            [np.bincount(ids, minlength=vocab_size) for ids in self._templates]
        )
        self._needed = [
            math.ceil(round(count * min_coverage, 9)) for count in words.counts
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches sorted by position, with offsets in code points.

        Overlaps are resolved in favour of the most aligned words, then the highest coverage.
        """
        words = _tokenize(texts)
        word_ids = np.asarray(
            pc.index_in(words.hashes(), pa.array(self._vocabulary)).fill_null(-1)
        )
        known = np.flatnonzero(word_ids >= 0)
        text_idx = runs.owners(words.counts)
        matches = [
            match
            for tmpl_idx, bag in enumerate(self._bags)
            for match in self._search(
                tmpl_idx, words, word_ids, known[bag[word_ids[known]] > 0]
            )
        ]
        is_covered = np.zeros(len(words), dtype=bool)
        selected = []
        for match in sorted(matches, key=lambda m: (-m.aligned, -m.coverage, *m[2:])):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                selected.append(match)
        selected.sort(key=lambda m: m.first)
        firsts, lasts = (
            np.array([match[-2:] for match in selected], dtype=int).reshape(-1, 2).T
        )
        offsets = [
            words.text_bounds[text_idx[firsts]],
            words.starts[firsts],
            words.ends[lasts],
        ]
        results = [[] for _ in texts]
        for match, base, start, end in zip(
            selected, *to_code_point_offsets(words.data, np.stack(offsets))
        ):
            record = (
                self._names[match.template],
                match.coverage,
                start - base,
                end - base,
            )
            results[text_idx[match.first]].append(record)
        return pa.array(results, pa.list_(_MATCH_TYPE))

    def _search(
        self, tmpl_idx: int, words: Words, word_ids: np.ndarray, hits: np.ndarray
    ) -> Iterator[_Match]:
        """Yield a template's matches, aligning only windows with enough bag-of-words overlap."""
        template = self._templates[tmpl_idx]
        bag = self._bags[tmpl_idx]
        min_aligned = self._needed[tmpl_idx]
        width = int(len(template) * (1 + MAX_INSERTION_RATIO)) + 2
        lasts = hits[min_aligned - 1 :]
        next_start = 0
        for hit in np.flatnonzero(lasts - hits[: len(lasts)] < width).tolist():
            if (start := int(hits[hit])) < next_start:
                continue
            end = min(
                start + width, words.firsts[words.firsts.searchsorted(start, "right")]
            )
            counts = np.bincount(
                word_ids[hits[hit : hits.searchsorted(end)]], minlength=len(bag)
            )
            if np.minimum(counts, bag).sum() < min_aligned:
                continue
            positions = [
                start + pos for pos, _ in align(word_ids[start:end].tolist(), template)
            ]
            if len(positions) >= min_aligned:
                coverage = len(positions) / len(template)
                yield _Match(
                    len(positions), coverage, tmpl_idx, positions[0], positions[-1]
                )
                if coverage == 1:
                    next_start = positions[-1] + 1


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into alphanumeric tokens, lowercasing ASCII letters only."""
    data, text_bounds = text_bytes(pc.ascii_lower(texts))
    in_word = (
        ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | (data >= 128)
    )
    # These UTF-8 lead bytes start non-ASCII symbols, quotes, dashes and spaces.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        symbol_offsets = np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
        in_word[symbol_offsets[symbol_offsets < len(data)]] = False
    return Words(data, text_bounds, in_word)
