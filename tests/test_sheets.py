"""Tests for reading CSV and XLSX sheet files. The corrupt files are synthetic."""

import csv
import io
import os
from datetime import date

import pytest
from hypothesis import given, settings, strategies

from shelfgauge.plans import ingest
from shelfgauge.schemas import CELL_COLUMNS, SHEET_HEADERS
from shelfgauge.sources import sheet_formats
from shelfgauge.sources.drop_folders import FileOpener, StorageError
from shelfgauge.sources.snapshots import Snapshot
from shelfgauge.streaming import jobs
from tests.helpers import assert_same_rows, read_table, to_sorted_tuples, write_table
from tests.samples import (
    make_sheet_file_rows,
    make_xlsx_package,
    write_store_folders,
    make_workbook,
)

VALID_WORKBOOK = make_workbook(
    [["price", "product_name"], [12.5, "Tea"], [], [None, "NA"]], shared=True
)
SAMPLE_FILES = {
    (
        "StoreA",
        "a_2026-04-07.csv",
    ): b'\xef\xbb\xbfPrice,Page,Name\r\n\r\n9,1,"x,""y""\r\n"\r\n8\r\n',
    ("StoreA", "a 100%+ 2026-04-08.csv"): b"Name,Price\n",
    ("StoreA", "empty 100%+ 2026-04-09.csv"): b"",
    ("StoreA", "a_latest.csv"): b"Name\nx\n",
    ("StoreA", "a_2026-13-45.csv"): b"Name\nx\n",
    ("StoreA", "a_2026-04-10.CSV"): b"Name\nx\n",
    ("StoreB", "b_09-04-2026.xlsx"): VALID_WORKBOOK,
    ("StoreB", "~$b_09-04-2026.xlsx"): b"\tlock",
}

cell_table_strategy = strategies.lists(
    strategies.lists(
        strategies.text('a1 ,"\\\n\r\t<&é🌾', max_size=5), min_size=10, max_size=10
    )
)


def read_sheet(file_name: str, content: bytes) -> list[tuple] | None:
    if (sheet := sheet_formats.read_sheet(file_name, io.BytesIO(content))) is None:
        return None
    row_count, rows = sheet[0], list(sheet[1])
    assert row_count == len(rows)
    return rows


def read_non_empty_cells(content: bytes, suffix: str = ".csv") -> list[dict] | None:
    rows = read_sheet(f"sheet{suffix}", content)
    return rows and [
        {name: cell for name, cell in zip(CELL_COLUMNS, row) if cell} for row in rows
    ]


@settings(derandomize=True, database=None, deadline=None)
@given(
    cell_table_strategy,
    strategies.permutations(range(10)),
    strategies.sampled_from(["\n", "\r\n"]),
)
def test_csv_round_trip_preserves_cells_in_any_column_order(
    rows, column_order, line_terminator
):
    buffer = io.StringIO()
    lines = [
        [row[position] for position in column_order]
        for row in [list(SHEET_HEADERS), *rows]
    ]
    csv.writer(buffer, lineterminator=line_terminator).writerows(lines)
    expected = [tuple(cell or None for cell in row) for row in rows]
    assert read_sheet("a.csv", buffer.getvalue().encode()) == expected


@settings(derandomize=True, database=None, deadline=None)
@given(cell_table_strategy, strategies.booleans())
def test_workbook_round_trip_preserves_cells(rows, shared_strings):
    expected = [tuple(cell or None for cell in row) for row in rows if any(row)]
    assert (
        read_sheet(
            "a.xlsx", make_workbook([list(SHEET_HEADERS), *rows], shared=shared_strings)
        )
        == expected
    )


@pytest.mark.parametrize("shared", [False, True])
def test_reads_all_rows_of_large_workbook(shared):
    rows = [[f"product {number} 🌾", number] for number in range(20_000)]
    actual = read_non_empty_cells(
        make_workbook([["Name", "Price"], *rows], shared=shared), ".xlsx"
    )
    assert actual == [{"name_1": name, "price_1": str(price)} for name, price in rows]


def test_header_matching_is_exact_and_uses_first_duplicate():
    content = b"price,Price,Price,PRICE, Name,\n1,2,3,4,5,6\n,,3\n \n"
    assert read_non_empty_cells(content) == [
        {"price_2": "1", "price_1": "2"},
        {},
        {"price_2": " "},
    ]


def test_reads_unescaped_quotes_and_very_long_fields():
    assert read_non_empty_cells(b'Name\nTV 32" set\n"a"b') == [
        {"name_1": 'TV 32" set'},
        {"name_1": "ab"},
    ]
    assert read_non_empty_cells(b"Name\n" + b"x" * 500_000) == [
        {"name_1": "x" * 500_000}
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"\xef\xbb\xbf\r\n\n",
        b"Name\nCr\xe8me\n",
        b'Name\nok\n"cut',
        b'Name\n"',
        b"Name\nok\na,\n",
    ],
)
def test_malformed_csv_is_rejected_entirely(content):
    assert read_non_empty_cells(content) is None


def test_reads_all_workbook_cell_types():
    header_xml = "".join(
        f'<c t="inlineStr"><is><t>{header}</t></is></c>'
        for header in ("Name", "Unit", "Quantity")
    )
    rows_xml = f"""
        <row><c r="A1" s="1"/></row>
        <row>{header_xml}<c r="AB2" t="str"><f>X</f><v>Price</v></c></row>
        <row><c r="A3" t="s"><v>0</v></c><c r="C3" t="b"><v>1</v></c>
             <c r="AB3"><v>1.50E2</v></c></row>
        <row><c r="B4" t="e"><v>#N/A</v></c></row>"""
    shared_strings_xml = (
        "<si><r><t>Ri</t></r><r><rPr/><t>ce_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    assert read_non_empty_cells(
        make_xlsx_package(rows_xml, shared_strings_xml), ".xlsx"
    ) == [
        {"name_1": "Rice\r", "quantity_1": "TRUE", "price_1": "1.50E2"},
        {"unit_1": "#N/A"},
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        VALID_WORKBOOK[:-30],
        make_xlsx_package("<row>"),
        make_xlsx_package('<row><c t="s"><v>3</v></c></row>'),
        make_xlsx_package("", leave_out="xl/workbook.xml"),
        make_xlsx_package("", leave_out="xl/worksheets/sheet1.xml"),
    ],
    ids=[
        "empty",
        "cut off",
        "bad XML",
        "unknown string",
        "no workbook",
        "sheet missing",
    ],
)
def test_incomplete_workbook_is_unreadable(content):
    assert read_non_empty_cells(content, ".xlsx") is None


def test_workbook_reader_does_not_raise_on_single_byte_corruption():
    original_rows = read_sheet("a.xlsx", VALID_WORKBOOK)
    for offset in range(len(VALID_WORKBOOK)):
        for mask in (0x01, 0x04, 0x06, 0xFF):
            corrupted = bytearray(VALID_WORKBOOK)
            corrupted[offset] ^= mask
            assert read_sheet("a.xlsx", bytes(corrupted)) in (None, original_rows)


@pytest.mark.parametrize("source", ["table", "folders"])
def test_files_are_logged_and_scanned(spark, tmp_path, source):
    write_table(tmp_path, "sheet_files", make_sheet_file_rows(SAMPLE_FILES))
    options = (
        {"folders": write_store_folders(tmp_path, SAMPLE_FILES)}
        if source == "folders"
        else {}
    )

    log_df = ingest.sheet_file_log(spark, str(tmp_path), **options)
    assert set(
        to_sorted_tuples(log_df, "file_name", "price_date", "status", "row_count")
    ) == {
        ("a_2026-04-07.csv", date(2026, 4, 7), "loaded", 2),
        ("a 100%+ 2026-04-08.csv", date(2026, 4, 8), "loaded", 0),
        ("empty 100%+ 2026-04-09.csv", date(2026, 4, 9), "unreadable", None),
        ("a_latest.csv", None, "no_date", None),
        ("a_2026-13-45.csv", None, "bad_date", None),
        ("a_2026-04-10.CSV", date(2026, 4, 10), "ignored", None),
        ("b_09-04-2026.xlsx", date(2026, 4, 9), "loaded", 2),
        ("~$b_09-04-2026.xlsx", date(2026, 4, 9), "unreadable", None),
    }
    assert log_df.count() == len(SAMPLE_FILES)
    csv_df = ingest.csv_sheet_scan(spark, str(tmp_path), **options)
    assert to_sorted_tuples(csv_df, "store_name", "row_no", "name_1", "price_1") == [
        ("StoreA", 1, 'x,"y"\r\n', "9"),
        ("StoreA", 2, None, "8"),
    ]
    workbook_df = ingest.workbook_sheet_scan(spark, str(tmp_path), **options)
    assert to_sorted_tuples(
        workbook_df, "store_name", "row_no", "name_2", "price_2"
    ) == [
        ("StoreB", 1, "Tea", "12.5"),
        ("StoreB", 2, "NA", None),
    ]


def test_ingest_handles_unusual_file_names_and_sizes(spark, tmp_path, output):
    names = [
        template % "2026-04-01"
        for template in ("_a_%s.csv", ".%s.csv", "%sT10:30.csv", "{*[%s.csv")
    ]
    files = {("A 1%", name): b"Name,Price\nTea,5\n" for name in names}
    files |= {("A 1%", "2026-04-02.csv"): b"", ("A 1%", "backup.zip"): b""}
    write_table(tmp_path, "sheet_files", make_sheet_file_rows(files))
    folders = write_store_folders(tmp_path, files)
    location = str(tmp_path)
    # The file is sparse, so it uses no disk space.
    os.truncate(tmp_path / "A 1%" / "backup.zip", 3 * 2**30)
    (tmp_path / "A 1%" / "archive").mkdir()

    streamed_df = jobs.stream_sheet_ingest(
        spark, location, output=output, folders=folders
    )
    batch_df = ingest.csv_sheet_scan(spark, location, folders=folders)
    assert (
        to_sorted_tuples(streamed_df, "source_file")
        == to_sorted_tuples(batch_df, "source_file")
        == sorted(zip(names))
    )
    skipped = {"2026-04-02.csv": "unreadable", "backup.zip": "ignored"}
    expected = dict.fromkeys(names, "loaded") | skipped
    for log_df in (
        ingest.sheet_file_log(spark, location),
        ingest.sheet_file_log(spark, location, folders=folders),
        Snapshot.latest(spark, output).read("sheet_log"),
    ):
        assert to_sorted_tuples(log_df, "file_name", "status") == sorted(
            expected.items()
        )


def test_missing_file_is_unreadable_but_storage_error_propagates(tmp_path):
    class FailingStream(io.BytesIO):
        def read1(self, size=-1):
            raise StorageError("the connection was reset")

    assert (
        sheet_formats.read_sheet(
            "a.csv", FileOpener().open(f"file:{tmp_path}", "a.csv")
        )
        is None
    )
    with pytest.raises(StorageError):
        sheet_formats.read_sheet("a.csv", FailingStream())


def test_sheet_exceeding_row_buffer_is_fully_read_or_rejected(monkeypatch):
    monkeypatch.setattr(sheet_formats, "MAX_HELD_ROWS", 2)
    expected = [{"name_1": name} for name in "abc"]
    assert (
        read_non_empty_cells(b"Name\na\nb\nc")
        == read_non_empty_cells(make_workbook([["Name"], *"abc"]), ".xlsx")
        == expected
    )
    assert read_non_empty_cells(b"Name\na\nb\nc,d") is None


def test_file_exceeding_batch_size_preserves_all_rows_in_order(spark, tmp_path):
    row_counts = {"2026-01-01.csv": 3, "2026-01-02.csv": 25_000, "2026-01-03.csv": 2}
    files = {
        ("S", name): "\n".join(
            ["Name", *(f"{name}{i + 1}" for i in range(row_count))]
        ).encode()
        for name, row_count in row_counts.items()
    }
    write_table(tmp_path, "sheet_files", make_sheet_file_rows(files))
    csv_df = ingest.csv_sheet_scan(spark, str(tmp_path))
    assert (
        csv_df.where("name_1 = concat(source_file, row_no)").distinct().count()
        == 25_005
    )
    assert csv_df.count() == 25_005


def test_table_and_folder_sources_return_same_rows(spark, medium_tables, tmp_path):
    files = read_table(medium_tables, "sheet_files")
    folders = write_store_folders(
        tmp_path,
        {(file["store_name"], file["file_name"]): file["file_bytes"] for file in files},
    )
    for step in (
        ingest.sheet_file_log,
        ingest.csv_sheet_scan,
        ingest.workbook_sheet_scan,
    ):
        assert_same_rows(
            step(spark, medium_tables, folders=folders).drop("file_id"),
            step(spark, medium_tables).drop("file_id"),
        )
