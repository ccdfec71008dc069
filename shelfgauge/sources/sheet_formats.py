"""Decode a single CSV or XLSX sheet file within a Spark task.

Spark has no XLSX reader, and its CSV reader can neither match columns by name when headers differ
between files nor reject a file as a whole.
"""

import csv
import functools
import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import IO
from xml.etree import ElementTree

from shelfgauge.schemas import SHEET_HEADERS
from shelfgauge.sources.drop_folders import StorageError

# The cell values of one row, keyed by zero-based column index.
Record = dict[int, str]

# Longer sheets are decoded twice instead of buffered in memory: once to validate, once to stream.
MAX_HELD_ROWS = 100_000

_XML_CHUNK_BYTES = 256 * 1024
_MAX_FIELD_CHARS = 2**28

# No UTF-8 file decodes to a lone surrogate. Appended as the last line, it is parsed as a separate
# record unless the file ends inside a quoted field.
_EOF_SENTINEL = "\ud800"

# The XLSX escape sequence for characters that are not allowed in XML.
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def read_sheet(file_name: str, file: IO[bytes]) -> tuple[int, Iterable[tuple]] | None:
    """Return a file's data row count and its rows, with one cell per entry of `SHEET_HEADERS`.

    Return None if any part of the file is corrupt.
    """
    rows = _iter_rows(file_name, file)
    try:
        buffered_rows = list(islice(rows, MAX_HELD_ROWS))
        remaining_count = sum(1 for _ in rows)
    except (MemoryError, StorageError):
        raise
    except Exception:
        # Corruption can raise errors in any of the ZIP, compression, XML, text and CSV layers.
        # Failures unrelated to the file's content are re-raised above so Spark retries the task.
        return None
    return len(buffered_rows) + remaining_count, (
        _iter_rows(file_name, file) if remaining_count else buffered_rows
    )


def _iter_rows(file_name: str, file: IO[bytes]) -> Iterator[tuple[str | None, ...]]:
    file.seek(0)
    records = (
        _iter_workbook_records(file)
        if file_name.endswith(".xlsx")
        else _iter_csv_records(file)
    )
    index_by_header = {}
    for index, header in sorted(next(records, {}).items()):
        index_by_header.setdefault(header, index)
    selected_indices = [index_by_header.get(header) for header in SHEET_HEADERS]
    for record in records:
        yield tuple(map(record.get, selected_indices))


def _iter_csv_records(file: IO[bytes]) -> Iterator[Record]:
    lines = io.TextIOWrapper(file, "utf-8-sig", newline="")
    csv.field_size_limit(_MAX_FIELD_CHARS)
    num_columns = None
    for fields in filter(None, csv.reader(chain(lines, ["\n", _EOF_SENTINEL]))):
        if fields[-1].endswith(_EOF_SENTINEL):
            if fields != [_EOF_SENTINEL] or num_columns is None:
                raise ValueError("the file is empty or ends inside a quoted field")
            lines.detach()
            return
        num_columns = num_columns or len(fields)
        if len(fields) > num_columns:
            raise ValueError("a record has more fields than the header")
        yield {index: value for index, value in enumerate(fields) if value}


def _iter_workbook_records(file: IO[bytes]) -> Iterator[Record]:
    package = zipfile.ZipFile(file)
    sheet_part, strings_part = _find_workbook_parts(package)
    string_items = (
        _iter_child_elements(package.open(strings_part), "*") if strings_part else ()
    )
    shared_strings = [
        _parse_rich_text(item, item.tag.removesuffix("si")) for item in string_items
    ]
    get_column_index = functools.cache(_column_letters_to_index)
    for row in _iter_child_elements(package.open(sheet_part), "*/{*}sheetData"):
        namespace = row.tag.removesuffix("row")
        value_tag, record, index = namespace + "v", {}, -1
        for cell in row:
            cell_ref, cell_type = cell.get("r"), cell.get("t")
            index = (
                get_column_index(cell_ref.rstrip("0123456789"))
                if cell_ref
                else index + 1
            )
            value = cell.findtext(value_tag)
            if cell_type == "s" and value:
                value = shared_strings[int(value)]
            elif (
                cell_type == "inlineStr"
                and (item := cell.find(namespace + "is")) is not None
            ):
                value = _parse_rich_text(item, namespace)
            elif cell_type == "b" and value:
                value = "TRUE" if value == "1" else "FALSE"
            if value:
                record[index] = value
        if record:
            yield record


def _iter_child_elements(
    xml: IO[bytes], parent_path: str
) -> Iterator[ElementTree.Element]:
    """Stream an element's children, releasing them once read so large sheets fit in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := xml.read(_XML_CHUNK_BYTES):
        for parent in document.iterfind(parent_path):
            # The last child may be incomplete until the next chunk is parsed.
            yield from parent[:-1]
            del parent[:-1]
        parser.feed(chunk)
    parser.close()
    for parent in document.iterfind(parent_path):
        yield from parent


def _find_workbook_parts(package: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the part names of the first worksheet and the shared strings table, if present."""
    workbook_part = dict(_read_relationships(package, "").values()).get(
        "officeDocument", "xl/workbook.xml"
    )
    relationships = _read_relationships(package, workbook_part)
    sheet_parts = [
        relationships[rel_id][1]
        for sheet in ElementTree.fromstring(package.read(workbook_part)).iterfind(
            "{*}sheets/{*}sheet"
        )
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id") and relationships[rel_id][0] == "worksheet"
    ]
    if not set(sheet_parts) <= set(package.namelist()):
        raise ValueError("a worksheet is missing")
    return sheet_parts[0], dict(relationships.values()).get("sharedStrings")


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target of each relationship of a package part, keyed by ID."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    if rels_path not in package.namelist():
        return {}
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in ElementTree.fromstring(package.read(rels_path))
    }


def _parse_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate a string item's plain text and formatted runs, excluding phonetic hints."""
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    if "_x" in text:
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return text


def _column_letters_to_index(letters: str) -> int:
    """Convert column letters to a zero-based index, e.g. 'A' to 0 and 'AA' to 26."""
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
