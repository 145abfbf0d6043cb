"""Tests for restoring and reading CSV exports. The malformed lines are synthetic."""

from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tillworks.plans import loading
from tillworks.sources.csv_exports import STANDARD_HEADER, read_exports, restore_exports
from tillworks.sources.inputs import read_table


def test_restore_preserves_line_order_and_writes_header_to_each_part_file(
    spark, tmp_path
):
    texts = {5: "e", 1: "Own,Header", 3: "c", 2: "b", 6: "f"}
    lines_df = make_dataframe(
        spark, "export_lines", [("a.csv", n, text, "x") for n, text in texts.items()]
    )
    restore_exports(lines_df, str(tmp_path / "csv"), lines_per_file=4)
    restored = sorted(path.read_text() for path in tmp_path.rglob("*.txt"))
    assert restored == ["Own,Header\nb\nc\n", f"{STANDARD_HEADER}\ne\nf\n"]


def test_splitting_into_part_files_preserves_rows(spark, odd_shop, tmp_path):
    lines_df = read_table(spark, odd_shop, "export_lines")
    exports = restore_exports(lines_df, str(tmp_path / "csv"), lines_per_file=7)
    assert_same_rows(
        read_exports(spark, exports), run_sql(odd_shop, "csv_ingest_union")
    )


def test_columns_are_matched_by_position_regardless_of_headers_and_line_endings(
    spark, tmp_path
):
    spreadsheet_csv = '\ufeffNo,Code\r\n1,007," A, ""B""",2,d,1.5,17.0,É\r\n'
    (tmp_path / "a.csv").write_bytes(spreadsheet_csv.encode())
    (tmp_path / "b.csv").write_text(
        "Country,Invoice\nC1,x,,two,d,1,GUEST,N,extra\nC2\n"
    )
    lines_df = read_exports(
        spark, {name: str(tmp_path / f"{name}.csv") for name in "ab"}
    )
    assert collect_sorted_rows(lines_df) == [
        ("1", "007", ' A, "B"', 2, "d", 1.5, 17, "É", "a"),
        ("C1", "x", None, None, "d", 1.0, None, "N", "b"),
        ("C2", *[None] * 7, "b"),
    ]


def test_export_with_only_blank_header_does_not_affect_other_exports(spark, tmp_path):
    lines = [
        ("a", 1, " ", "blank"),
        ("b", 1, "", "headless"),
        ("b", 2, "1", "headless"),
    ]
    exports = restore_exports(
        make_dataframe(spark, "export_lines", lines), str(tmp_path / "csv")
    )
    assert collect_sorted_rows(read_exports(spark, exports)) == [
        ("1", *[None] * 7, "headless")
    ]


def test_accepts_any_number_of_extra_fields(spark, tmp_path):
    commas = "," * 21_000
    texts = [
        "Header",
        '1,"a,b",c,2,d,1.5,17,X' + ",extra" * 21_000,
        commas,
        f'2,"{commas}',
    ]
    (tmp_path / "wide.csv").write_text("\n".join(texts))
    lines = [
        ("wide.csv", line_no, text, "wide") for line_no, text in enumerate(texts, 1)
    ]
    data_dir = write_tables(tmp_path / "tables", export_lines=lines)
    expected = [
        ("1", "a,b", "c", 2, "d", 1.5, 17, "X", "wide"),
        ("2", commas, *[None] * 6, "wide"),
        (*[None] * 8, "wide"),
    ]
    assert (
        collect_sorted_rows(read_exports(spark, {"wide": str(tmp_path / "wide.csv")}))
        == expected
    )
    assert collect_sorted_rows(loading.csv_ingest_union(spark, data_dir)) == expected
    assert (
        len(collect_sorted_rows(loading.ingest_validation_report(spark, data_dir))) == 1
    )
    assert len(collect_sorted_rows(loading.csv_schema_inference(spark, data_dir))) == 8
