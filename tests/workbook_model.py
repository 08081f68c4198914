"""Workbook ingest by brute force, one download after the other, to compare the jobs with."""

import base64
import binascii
import io
import json
import re
import unicodedata
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime
from functools import cache, reduce
from typing import NamedTuple
from xml.dom import minidom

from ballotgrid.model import STATION_HEADERS
from tests.support import read_table_rows

NON_PARTY_HEADERS = {
    *STATION_HEADERS,
    "CodigoDepartamento",
    "NombreDepartamento",
    "Descripcion",
    "CodigoPais",
    "NombrePais",
}


class Block(NamedTuple):
    header_row: int
    names: list[str]
    stations: dict[int, dict[str, str]]

    @property
    def is_void(self) -> bool:
        return len(set(self.names)) < len(self.names)

    @property
    def parties(self) -> list[str]:
        return [name for name in self.names if name not in NON_PARTY_HEADERS]

    def total(self, names: list[str]) -> int:
        return sum(
            parse_int(row.get(name)) or 0
            for row in self.stations.values()
            for name in names
        )


class Sheet(NamedTuple):
    download: dict
    number: int
    name: str
    cells: dict[tuple[int, int], tuple[str, bool]]

    def blocks(self) -> list[Block]:
        rows, blocks = defaultdict(dict), []
        for (row_no, column_no), (text, _) in sorted(self.cells.items()):
            rows[row_no][column_no] = text
        for row_no, row in rows.items():
            if row.get(1) == "CodigoMesa":
                blocks.append(Block(row_no, list(row.values()), {}))
            elif blocks and 1 in row and not blocks[-1].is_void:
                blocks[-1].stations[row_no] = {
                    name: row.get(at) for at, name in enumerate(blocks[-1].names, 1)
                }
        return blocks

    def identity(self) -> dict:
        plain = re.sub("[̀-ͯ]", "", unicodedata.normalize("NFD", self.name.lower()))
        feed = {name: self.download[name] for name in ("feed_id", "round_no", "dept")}
        return feed | {"contest_slug": "-".join(re.findall("[a-z0-9]+", plain))}


def parse_int(text: str | None) -> int | None:
    return (
        int(text.removesuffix(".0"))
        if re.fullmatch(r"-?[0-9]{1,18}(\.0)?", text or "")
        else None
    )


@cache
def opened_downloads(folder: str) -> list[dict]:
    """Each download with its `status`, `file_bytes`, `published_at` and list of `sheets`, oldest first."""
    downloads = sorted(
        read_table_rows(folder, "downloads"),
        key=lambda row: (row["received_at"], row["download_id"]),
    )
    for row in downloads:
        row.update(
            {"file_bytes": None, "published_at": None, "sheets": []} | _open(row)
        )
    return downloads


def load_latest_sheets(folder: str) -> list[tuple[Sheet, int]]:
    """The last sheet with a header per feed and contest, and the number of downloads that had one."""
    versions = defaultdict(dict)
    for opened in opened_downloads(folder):
        for sheet in filter(Sheet.blocks, opened["sheets"]):
            versions[tuple(sheet.identity().values())][opened["download_id"]] = sheet
    return [(list(found.values())[-1], len(found)) for found in versions.values()]


def _open(row: dict) -> dict:
    try:
        body = json.loads(row["body"] or "")
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return {"status": "not_object"}
    encoded = body.get("archivo") or (
        isinstance(body.get("data"), dict) and body["data"].get("archivo")
    )
    if not encoded:
        return {"status": "no_file"}
    try:
        file = base64.b64decode(str(encoded), validate=True)
        sheets = [
            Sheet(row, number, *sheet)
            for number, sheet in enumerate(_read_sheets(file), 1)
        ]
    except (binascii.Error, zipfile.BadZipFile, KeyError):
        return {"status": "bad_file"}
    try:
        issued = datetime.strptime(
            str(body.get("fecha")).strip()[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S"
        )
    except ValueError:
        issued = row["received_at"]
    return {
        "status": "ok",
        "file_bytes": len(file),
        "published_at": issued,
        "sheets": sheets,
    }


def _read_sheets(file: bytes) -> Iterator[tuple[str, dict]]:
    def find(part: str, tag: str) -> list:
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(
            zipfile.ZipFile(io.BytesIO(file)).read(path)
        ).getElementsByTagName(tag)

    def text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for found in element.getElementsByTagName(tag)
            for node in found.childNodes
        )

    links = [
        dict(link.attributes.items())
        for link in find("_rels/workbook.xml.rels", "Relationship")
    ]
    shared = [
        text(si, "t")
        for link in links
        if "sharedStrings" in link["Type"]
        for si in find(link["Target"], "si")
    ]
    for sheet in find("workbook.xml", "sheet"):
        cells = {}
        for cell in find(
            next(
                link["Target"]
                for link in links
                if link["Id"] == sheet.getAttribute("r:id")
            ),
            "c",
        ):
            letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column_no = reduce(
                lambda number, letter: 26 * number + ord(letter) - 64, letters, 0
            )
            kind = cell.getAttribute("t") or "n"
            if content := (
                shared[int(text(cell, "v"))]
                if kind == "s"
                else text(cell, "v") + text(cell, "t")
            ):
                cells[int(row_no), column_no] = content, kind == "n"
        yield sheet.getAttribute("name"), cells
