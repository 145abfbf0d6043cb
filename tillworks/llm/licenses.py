"""Detect licence texts and notices in documents, with the position and coverage of each match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import chunked_udf, null_to_empty, with_struct_fields
from tillworks.llm.kernels.patience import TemplateScanner
from tillworks.llm.license_templates import TEMPLATES

MIN_COVERAGE = 0.9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add columns with each text's template ``matches`` and their sorted, distinct ``licenses``.

    Words are runs of letters and digits; punctuation and ASCII case are ignored. Text and template
    are aligned using patience diff. Each match has a ``license``, a ``coverage`` (the fraction of
    template words aligned), and ``start`` and ``end`` offsets in code points. Overlapping matches
    are resolved by most aligned words, then highest coverage, then template order.

    Each row is scanned independently and in full, without a shuffle. A null or empty text has
    no matches.
    """
    scan_udf = chunked_udf(
        TemplateScanner(templates, min_coverage),
        "array<struct<license: string, coverage: double, start: long, end: long>>",
    )
    scanned = with_struct_fields(
        docs, F.struct(scan_udf(null_to_empty("text")).alias("matches"))
    )
    licenses = F.sort_array(F.array_distinct("matches.license"))
    return with_struct_fields(scanned, F.struct(licenses.alias("licenses")))
