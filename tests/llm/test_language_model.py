"""Test Bloom filter error rates, and model scores against exact counts and on held-out text."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from tillworks.llm import queries
from tillworks.llm.kernels.bloom import CountEncoding
from tillworks.llm.kernels.ngrams import Smoothing
from tillworks.llm.language_model import LanguageModel


def tokenize(text: str | None) -> list:
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        None,
    ]


def reference_base_scores(train_rows, rows) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    results = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        results.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return results


def reference_smoothed_scores(train_rows, rows, smoothing: Smoothing) -> list[tuple]:
    """Compute scores from exact counts quantized to their power-of-two bucket's geometric midpoint."""

    def iter_ngrams(text):
        padded = (None, *tokenize(text))
        for end in range(2, len(padded) + 1):
            yield [
                padded[end - n : end] for n in range(1, min(smoothing.order, end) + 1)
            ]

    def quantized_count(ngram):
        lower_bound = 1 << counts[ngram].bit_length() >> 1
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def log_prob(ngrams):
        prob = (quantized_count(ngrams[0]) + 0.5) / smoothed_total
        for ngram in ngrams[1:]:
            weight = smoothing.prior + smoothing.share * quantized_count(ngram[:-1])
            prob = (quantized_count(ngram) + weight * prob) / (
                quantized_count(ngram[:-1]) + weight
            )
        return math.log10(prob)

    counts = Counter(
        ngram
        for _, text in train_rows
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    smoothed_total = 0.5 + sum(
        count + 0.5 for ngram, count in counts.items() if len(ngram) == 1
    )
    return [(doc_id, sum(map(log_prob, iter_ngrams(text)))) for doc_id, text in rows]


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    encoding = CountEncoding()
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.7, len(keys))
    bits = encoding.build(keys, counts)
    error_ratios = encoding.counts(bits, np.array([0, len(bits)]), keys) / counts
    assert (
        error_ratios.min() > encoding.base**-0.5
        and np.mean(error_ratios > encoding.base**0.5) < 0.03
    )
    assert (
        np.mean(encoding.counts(bits, np.array([0, len(bits)]), absent_keys) > 0) < 0.03
    )


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0, "frequent_tokens": 5}])
def test_scores_match_reference_with_and_without_broadcast(spark, limits):
    train_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(random_text(n, 80, 25) for n in range(40))]),
        (3, "one"),
    ]
    rows = [*train_rows, (None, "W1 w2 Unknown"), (99, random_text(99, 20_000, 40))]
    smoothing = Smoothing(order=3, prior=2)
    low_error_encoding = CountEncoding(base=2, bits_per_entry=400, probes=16)
    model = LanguageModel.train(
        documents(spark, train_rows), smoothing, low_error_encoding, 2000
    )
    scored_df = model.score(
        add_conflicting_columns(documents(spark, rows), "row", "score", "bundle"),
        **limits,
    )
    assert_same_rows(scored_df.drop("score"), reference_base_scores(train_rows, rows))
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        reference_smoothed_scores(train_rows, rows, smoothing),
    )


def test_empty_shards_and_empty_model_score_the_same_with_and_without_broadcast(spark):
    docs = documents(spark, [(1, "a " * 400), (2, random_text(1, 300))])
    for train_df in (docs.filter("doc_id = 1"), docs.limit(0)):
        model = LanguageModel.train(train_df, text_bytes_per_shard=40)
        assert_same_rows(model.score(docs, broadcast_bytes=-1), model.score(docs))
    assert model.score(docs).select("n_known", "score").distinct().collect() == [
        (0, 0.0)
    ]


def test_held_out_text_scores_above_baseline_and_reordered_text_below(spark):
    def generate_markov_words(seed):
        rng, states = random.Random(seed), [0]
        for _ in range(200):
            states.append((states[-1] * 7 + rng.randrange(3)) % 101)
        return [f"w{state}" for state in states]

    train_df = documents(
        spark, [(n, " ".join(generate_markov_words(n))) for n in range(300)]
    )
    held_out_df = documents(
        spark,
        [
            (1, " ".join(generate_markov_words(999))),
            (2, " ".join(sorted(generate_markov_words(999)))),
        ],
    )
    model = LanguageModel.train(train_df)
    original, reordered = sorted(model.score(held_out_df).collect())
    assert (
        original.score > 0.6 * original.base_score
        and reordered.score < reordered.base_score
    )
    assert (
        model.filter_bytes
        > LanguageModel.train(train_df.filter("doc_id < 9")).filter_bytes
    )


def test_job_trains_on_four_folds_and_scores_all_documents(spark, small_shop):
    rows = read_table_rows(small_shop, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    scored_df = queries.language_model_scores(spark, small_shop)
    assert_same_rows(
        scored_df.drop("held_out", "train_tokens", "score"),
        reference_base_scores(train_rows, rows),
    )
    n_train_tokens = sum(len(tokenize(text)) for _, text in train_rows)
    expected = [(row[0], row not in train_rows, n_train_tokens) for row in rows]
    assert_same_rows(scored_df.select("doc_id", "held_out", "train_tokens"), expected)
