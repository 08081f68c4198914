"""Extract raw cell text from an XLSX workbook. The values are interpreted downstream in Spark."""

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser

_MAX_COLUMNS = 16_384
_MAX_ROWS = 2**31
_CHUNK_BYTES = 1 << 16


class SheetRow(NamedTuple):
    """The non-empty cells of a row, with 0-based `columns`. Numbers are kept as the raw text from the file."""

    row_no: int
    columns: list[int]
    texts: list[str]
    is_number: list[bool]


def read_sheets(workbook: bytes) -> Iterator[tuple[int, str, Iterator[SheetRow]]]:
    """Yield the total sheet count, sheet name and a lazy iterator of non-empty rows for each sheet, in order."""
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive:
        rels = list(_iter_children(archive, "xl/_rels/workbook.xml.rels"))
        part_paths = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[
                1:
            ]
            for rel in rels
        }
        shared_strings = [
            _parse_string_item(item)
            for rel in rels
            if rel.get("Type", "").endswith("/sharedStrings")
            for item in _iter_children(archive, part_paths[rel.get("Id")])
        ]
        sheets = list(_iter_children(archive, "xl/workbook.xml", "*/{*}sheets"))
        column_index = cache(_column_index)
        for sheet in sheets:
            rel_id = next(
                value for name, value in sheet.items() if name.endswith("}id")
            )
            rows = _iter_children(archive, part_paths[rel_id], "*/{*}sheetData")
            yield len(sheets), sheet.attrib["name"], _parse_rows(
                rows, shared_strings, column_index
            )


def _iter_children(
    archive: zipfile.ZipFile, part_path: str, xpath: str = "*"
) -> Iterator[Element]:
    """Stream the children of an XML part's root, or of the element at `xpath`, without loading the whole tree."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part_path) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            for parent in document.findall(xpath):
                # The last child may not be fully parsed yet.
                yield from parent[:-1]
                del parent[:-1]
            parser.feed(chunk)
    parser.close()
    for parent in document.findall(xpath):
        yield from parent


def _parse_string_item(item: Element) -> str:
    """Return the text of a plain or rich text string, excluding phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith(("}r", "}is")):
            text += _parse_string_item(child)
    return text


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = 26 * index + ord(letter) - ord("A") + 1
    if not 0 < index <= _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return index - 1


def _parse_rows(
    rows: Iterator[Element],
    shared_strings: list[str],
    column_index: Callable[[str], int],
) -> Iterator[SheetRow]:
    row_no = 0
    for row in rows:
        value_tag = row.tag.removesuffix("row") + "v"
        row_no, index = int(row.get("r", row_no + 1)), -1
        if not 0 < row_no < _MAX_ROWS:
            raise ValueError(f"no such row: {row_no}")
        texts, numeric_columns = {}, set()
        for cell in row:
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            text = cell.findtext(value_tag)
            index = column_index(address.rstrip("0123456789")) if address else index + 1
            if cell_type == "n":
                numeric_columns.add(index)
            elif cell_type == "s" and text:
                text = shared_strings[int(text)]
            elif cell_type == "inlineStr":
                text = _parse_string_item(cell)
            if text:
                texts[index] = text
        if texts:
            columns = sorted(texts)
            yield SheetRow(
                row_no,
                columns,
                list(map(texts.get, columns)),
                [column in numeric_columns for column in columns],
            )
