"""Test patience alignment against a reference LCS, and license scanning on synthetic documents."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows
from tillworks.llm import queries
from tillworks.llm.kernels.patience import TemplateScanner, align
from tillworks.llm.license_templates import TEMPLATES
from tillworks.llm.licenses import MIN_COVERAGE, scan_licenses

MIT = TEMPLATES[0][1]


def find_matches(text: str) -> list[tuple]:
    matches = TemplateScanner(TEMPLATES, MIN_COVERAGE)(pa.array(["é before", text]))[
        1
    ].as_py()
    return [
        (match["license"], match["coverage"], text[match["start"] : match["end"]])
        for match in matches
    ]


def lcs_length(text, template) -> int:
    row = [0] * (len(template) + 1)
    for word in text:
        prev_row, row = row, [0]
        for j, template_word in enumerate(template):
            row.append(
                prev_row[j] + 1
                if word == template_word
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_alignment_is_common_subsequence_and_longest_for_unique_words(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )
    assert len(align(text, text)) == len(text)
    text, template = list(dict.fromkeys(text)), list(dict.fromkeys(template))
    assert len(align(text, template)) == lcs_length(text, template)


def test_each_template_in_code_comment_matches_only_its_own_license():
    for name, template in TEMPLATES:
        comment = template.upper().replace("\n", "\n * ").replace('"', "”")
        matches = find_matches(
            f"{random_text(1, 40)}\n/* {comment} */\n{random_text(2, 40)}"
        )
        assert [match[:2] for match in matches] == [(name, 1.0)]


def test_edits_reduce_coverage_and_reordered_or_partial_text_does_not_match():
    ((name, coverage, _),) = find_matches(replace_random_words(MIT, 1, 8))
    assert name == "MIT" and 0.9 < coverage < 0.97
    assert find_matches(" ".join(sorted(MIT.split()))) == find_matches(MIT[:500]) == []
    assert (
        find_matches("Released under the BSD License. Reserved: all of the rights.")
        == []
    )


def test_reports_code_point_offsets_for_repeated_notices_in_long_text():
    text = f"🙂 {random_text(1, 200_000)} All rights reserved. All rights reserved. Übrigens CC BY-NC 4.0"
    reserved_match = ("LicenseRef-all-rights-reserved", 1.0, "All rights reserved")
    assert find_matches(text) == [
        reserved_match,
        reserved_match,
        ("CC-BY-NC-4.0", 1.0, "CC BY-NC 4.0"),
    ]
    assert [match[:2] for match in find_matches(f"{MIT} {MIT} {MIT}")] == [
        ("MIT", 1.0)
    ] * 3


@pytest.mark.parametrize(
    ("line", "names"),
    [
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("# SPDX-License-Identifier: LGPL-3.0-only", ["LGPL-3.0"]),
        ("<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->", ["CC-BY-NC-SA-4.0"]),
        ("/* SPDX-License-Identifier: BSD-3-Clause */", ["BSD-3-Clause"]),
        ("// SPDX-License-Identifier: BSD-4-Clause", []),
        ("Every file needs an SPDX-License-Identifier line.", []),
    ],
)
def test_detects_license_from_spdx_tag(line, names):
    assert [
        match[0] for match in find_matches(f"{line}\n{random_text(1, 40)}")
    ] == names


def test_scan_handles_edge_cases_custom_templates_and_conflicting_columns(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "my house", "rules start"]),
        *[(None, "House rules!")] * 2,
    ]
    docs = add_conflicting_columns(documents(spark, rows), "matches", "Licenses")
    result_df = scan_licenses(docs, [("first", "house rules"), ("tied", "house rules")])
    expected = [(doc_id, ["first"] if doc_id is None else []) for doc_id, _ in rows]
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(docs, [("empty", "...")])


def test_job_matches_substring_search(spark, medium_shop):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "LicenseRef-all-rights-reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = [
        (doc_id, [name for name, notice in notices.items() if notice in text])
        for doc_id, text in read_table_rows(medium_shop, "documents", "doc_id", "text")
    ]
    assert_same_rows(queries.license_scan(spark, medium_shop).drop("matches"), expected)
