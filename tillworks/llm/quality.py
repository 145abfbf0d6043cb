"""Quality filters that reject documents that are too short, symbol-heavy or repetitive."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import chunked_udf, null_to_empty, with_struct_fields
from tillworks.llm.kernels import repetition

MIN_WORDS = 10
SENTENCE_CHARS = 150


class QualityRule(NamedTuple):
    """A document fails if metric ``part`` exceeds both ``percent`` of ``whole`` and ``free``.

    ``free`` is an absolute allowance that avoids rejecting a short page for a single link or an
    identical header and footer.
    """

    part: str
    percent: float
    whole: str = "word_chars"
    free: int = 0


# Line and n-gram thresholds are from Rae et al. 2021, "Scaling Language Models", table A1.
QUALITY_RULES = (
    QualityRule("n_repeat_words", 20, "n_words"),
    QualityRule("n_symbols", 25, "n_words", free=4),
    QualityRule("n_dup_lines", 30, "n_lines", free=2),
    QualityRule("dup_line_chars", 20, free=SENTENCE_CHARS),
    QualityRule("top_2gram_chars", 20),
    QualityRule("top_3gram_chars", 18),
    QualityRule("top_4gram_chars", 16),
    *(
        QualityRule(f"dup_{n}gram_chars", 20 - n, free=2 * SENTENCE_CHARS)
        for n in repetition.PASSAGE_LENGTHS
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Add quality metrics, the names of the ``failed`` metrics, and a ``kept`` flag to each row.

    Character counts are code points within words. The metrics are:

    - ``n_words``, ``word_chars``, and ``n_symbols``, which counts the characters ``#*$%&|<>``.
    - ``n_lines``: lines with at least one word. ``n_dup_lines`` and ``dup_line_chars`` cover those
      that duplicate an earlier line.
    - ``top_2gram_chars`` to ``top_4gram_chars``: the maximum of character count times frequency
      over n-grams that occur at least three times.
    - ``dup_5gram_chars`` to ``dup_10gram_chars``: characters covered by duplicate n-grams,
      including the first occurrence. ``n_repeat_words`` is the equivalent word count for 5-grams.

    Rows are evaluated independently, without a shuffle, so duplicate rows and null ids are
    preserved. Null or empty text scores 0 on every metric and fails on ``n_words``.
    """
    failed = _failed_rules(F.struct(*repetition.METRICS), rules, min_words)
    result = F.struct(failed.alias("failed"), (F.size(failed) == 0).alias("kept"))
    return with_struct_fields(with_struct_fields(docs, _quality_metrics()), result)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, without adding any columns."""

    def passes_rules(metrics: Column) -> Column:
        return F.size(_failed_rules(metrics, rules, min_words)) == 0

    return docs.filter(F.exists(F.array(_quality_metrics()), passes_rules))


def _quality_metrics() -> Column:
    schema = ", ".join(f"{name} long" for name in repetition.METRICS)
    return chunked_udf(repetition.measure, schema)(null_to_empty("text"))


def _failed_rules(
    metrics: Column, rules: Sequence[QualityRule], min_words: int
) -> Column:
    def check_rule(rule: QualityRule) -> Column:
        value = metrics[rule.part]
        total = metrics[rule.whole]
        return F.when(
            (value > rule.free) & (100 * value > rule.percent * total), rule.part
        )

    too_short = F.when(metrics["n_words"] < min_words, "n_words")
    return F.array_compact(F.array(too_short, *map(check_rule, rules)))
