"""Tests for the quality rules, with repetition metrics checked against a brute-force reference."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tillworks.llm.kernels import repetition
from tillworks.llm.quality import drop_low_quality, evaluate_quality


def brute_force_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [
        line for index, line in enumerate(lines) if line in lines[:index]
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": len("".join(split_words(" ".join(duplicate_lines)))),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        if n < 5:
            char_counts = (
                count * len("".join(ngram))
                for ngram, count in counts.items()
                if count > 2
            )
            metrics[f"top_{n}gram_chars"] = max(char_counts, default=0)
            continue
        covered = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(n)
        }
        metrics[f"dup_{n}gram_chars"] = sum(len(words[i]) for i in covered)
        metrics.setdefault("n_repeat_words", len(covered))
    return metrics


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "é ", *"a#\n\t"]), max_size=80), min_size=1
    )
)
def test_metrics_match_brute_force_on_repetitive_texts(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    assert repetition.measure(pa.array(texts)).to_pylist() == [
        brute_force_metrics(text) for text in texts
    ]


def test_edge_case_long_and_duplicate_rows_are_measured_independently(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 120_000, 30)]),
        (3, "one"),
        (None, "no id"),
    ]
    expected = [
        (i, *map(brute_force_metrics(text).get, repetition.METRICS)) for i, text in rows
    ]
    quality_df = evaluate_quality(documents(spark, rows))
    assert_same_rows(quality_df.select("doc_id", *repetition.METRICS), expected)


def test_reports_failed_rules_and_keeps_clean_text(spark):
    symbol_heavy = random_text(2, 40).replace(" ", " | ")
    repeated_lines = random_text(3, 99) + "\nok" * 4
    texts = [random_text(1, 10), random_text(1, 9), None, symbol_heavy, repeated_lines]
    quality_df = evaluate_quality(documents(spark, enumerate(texts))).select(
        "doc_id", "kept", "failed"
    )
    expected_failures = [[], ["n_words"], ["n_words"], ["n_symbols"], ["n_dup_lines"]]
    assert_same_rows(
        quality_df,
        [(i, not failed, failed) for i, failed in enumerate(expected_failures)],
    )


def test_rejects_repeated_paragraph_but_allows_matching_header_and_footer(spark):
    def make_text(header_words: int) -> str:
        return f"{random_text(1, header_words)}\n{random_text(2, 9 * header_words)}\n{random_text(1, header_words)}"

    quality_df = evaluate_quality(
        documents(spark, [(1, make_text(12)), (2, make_text(80))])
    )
    ngram_rules = [f"dup_{n}gram_chars" for n in range(5, 11)]
    assert_same_rows(quality_df.select("doc_id", "failed"), [(1, []), (2, ngram_rules)])


def test_conflicting_columns_are_overwritten_by_evaluation_and_preserved_by_filtering(
    spark,
):
    docs = add_conflicting_columns(
        documents(spark, [(1, random_text(1, 50)), (2, "short")]), "Kept", "n_words"
    )
    assert_same_rows(
        evaluate_quality(docs).select("kept", "n_words"), [(True, 50), (False, 1)]
    )
    assert drop_low_quality(docs).collect() == docs.filter("doc_id = 1").collect()


def test_job_matches_brute_force_and_agrees_with_labels(spark, small_shop):
    texts = dict(read_table_rows(small_shop, "documents", "doc_id", "text"))
    results = {
        row.doc_id: row for row in queries.quality_rules(spark, small_shop).collect()
    }
    assert results.keys() == texts.keys()
    for doc_id, row in results.items():
        expected = brute_force_metrics(texts[doc_id])
        assert all(
            row[name] == expected[name] for name in expected.keys() & row.asDict()
        )
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = read_table_rows(small_shop, "labels", "doc_id", "quality")
    assert sum(results[doc_id].kept == label for doc_id, label in labels) >= 0.9 * len(
        labels
    )
