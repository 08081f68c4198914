"""Builders for test input rows and files. All names, places and figures are synthetic."""

import base64
import csv
import io
import json
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ballotgrid.sources.tables import SCHEMAS

NOON = datetime(2025, 3, 9, 12)

AREAS = [
    {
        "area_code": "8",
        "area_level": "department",
        "area_name": "Río Ocho",
        "slug": "rio-ocho",
    }
    | {"finalist_a": "Z.P.", "finalist_b": "ALFA"},
    {"area_code": "2", "area_level": "department", "area_name": "Dos", "slug": "dos"},
    {"area_code": "801", "area_level": "province", "area_name": "Ribera"},
    {"area_code": "80101", "area_level": "municipality", "area_name": "Puerto"},
    {"area_code": "80102", "area_level": "municipality", "area_name": "Ñandú"},
]
CONTESTS = [
    {
        "contest": "alcalde",
        "slug": "alcalde",
        "scope_level": "municipality",
        "contest_ord": 0,
    },
    {
        "contest": "concejales",
        "slug": "concejales",
        "scope_level": "municipality",
        "contest_ord": 1,
    },
    {
        "contest": "gobernador",
        "slug": "gobernador-a",
        "scope_level": "department",
        "contest_ord": 2,
    }
    | {"alt_slug": "gobernador_a"},
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named input table's schema; missing fields are null."""
    schema_ddl = (
        SCHEMAS[table_name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<struct<", "struct(")
    )
    connection = duckdb.connect()
    connection.sql(f"CREATE TABLE shape ({schema_ddl.replace('>>', ')[]')})")
    return pa.Table.from_pylist(rows, connection.table("shape").to_arrow_table().schema)


def write_tables(folder: Path, **table_rows: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except areas and contests, which have defaults."""
    rows_by_table = {"areas": AREAS, "contests": CONTESTS} | table_rows
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def place(
    station: int, site: str = "10.1", municipality: str = "80101", **overrides
) -> dict:
    """Build a station's location and race columns, defaulting to the first-round governor race."""
    locality, site_no = map(int, site.split("."))
    codes = {
        "dept": municipality[0],
        "province_no": int(municipality[1:3]),
        "section_no": int(municipality[3:]),
    }
    names = {
        "site_name": f"Escuela {site}",
        "municipality_name": f"Villa {municipality}",
    }
    race = {"round_no": 1, "contest": "gobernador"}
    return (
        {"station": station, "locality": locality, "site_no": site_no}
        | race
        | codes
        | names
        | overrides
    )


def make_tally_rows(station: dict, votes: dict[str, int | None]) -> list[dict]:
    return [
        station | {"party": party, "party_ord": index, "votes": votes[party]}
        for index, party in enumerate(votes)
    ]


def make_count_tables(
    *tally_sheets: tuple[dict, dict[str, int | None]]
) -> dict[str, list[dict]]:
    """Build the turnout and tallies rows from (station, votes) pairs."""
    tallies = [
        row
        for station, votes in tally_sheets
        for row in make_tally_rows(station, votes)
    ]
    return {"turnout": [station for station, _ in tally_sheets], "tallies": tallies}


def make_map_bundle(
    bundle_id: int, sites: dict, shares: dict, contest: str = "gobernador"
) -> dict:
    return {
        "bundle_id": bundle_id,
        "contest": contest,
        "sites_json": json.dumps(sites),
        "shares_json": json.dumps(shares),
    }


def make_live_row(
    station: dict,
    published_hour: int,
    received_hour: int,
    votes: dict[str | None, int | None] | None,
) -> dict:
    """Build a snapshot row whose published and received times are given as hour offsets from `NOON`."""
    timestamps = {
        "published_at": NOON + timedelta(hours=published_hour),
        "received_at": NOON + timedelta(hours=received_hour),
    }
    party_votes = (
        None
        if votes is None
        else [{"party": party, "votes": count} for party, count in votes.items()]
    )
    return station | timestamps | {"party_votes": party_votes}


def make_six_station_election(*races: tuple[int, str]) -> dict[str, list[dict]]:
    """Build a small election, identical for each (round, contest). Site 11.2 has no valid votes and 11.3 no coordinates."""
    tally_sheets = [
        ("80101", "10.1", (30, 10, 0, None), 5, 5, 60),
        ("80101", "10.1", (20, 20, 0, None), 0, 10, 60),
        ("80101", "10.10", (1, 11, 20, None), 4, 4, 50),
        ("80102", "11.1", (10, 10, 0, 5), 0, 0, 30),
        ("80102", "11.2", (0, 0, 0, 0), 3, 2, 10),
        ("80102", "11.3", (0, 15, 0, 0), 0, 5, 40),
    ]
    turnout, tallies = [], []
    for round_no, contest in races:
        for station_no, (
            municipality,
            site,
            votes,
            blank_votes,
            null_votes,
            registered,
        ) in enumerate(tally_sheets, 1):
            station = place(
                station_no, site, municipality, round_no=round_no, contest=contest
            )
            valid_votes = sum(filter(None, votes))
            counts = {
                "reported_valid": valid_votes,
                "blank_votes": blank_votes,
                "null_votes": null_votes,
                "registered": registered,
            }
            turnout.append(
                station
                | counts
                | {"cast_votes": valid_votes + blank_votes + null_votes}
            )
            tallies += make_tally_rows(
                station, dict(zip(["Z.P.", "ALFA", "BETA - X", "GAMA"], votes))
            )
    points = [
        {"point_id": point_id, "locality": locality, "site_no": site_no, "x": x, "y": y}
        for point_id, (locality, site_no, x, y) in enumerate(
            [
                (10, 1, 0.0, 0.0),
                (10, 10, 6.0, 0.0),
                (11, 1, 3.0000012, 3.0),
                (11, 2, 0.0, 3.0),
            ]
        )
    ]
    return {"turnout": turnout, "tallies": tallies, "site_points": points}


def make_file_lines(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def csv_line(cells: list, separator: str = ",") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="").writerow(cells)
    return buffer.getvalue()


def workbook(sheets: list[tuple[str, list[list]]], inline: bool = False) -> bytes:
    """Build an XLSX file. Worksheet parts are numbered in reverse, so readers must take their order from `workbook.xml`."""
    shared_strings: dict[str, int] = {}

    def render_cell(row_no: int, index: int, value: object) -> str:
        address = (
            (chr(64 + index // 26) if index >= 26 else "")
            + chr(65 + index % 26)
            + str(row_no)
        )
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def render_row(row_no: int, cells: list) -> str:
        cells_xml = "".join(
            render_cell(row_no, index, value)
            for index, value in enumerate(cells)
            if value is not None
        )
        return f'<row r="{row_no}">{cells_xml}</row>' if cells_xml else ""

    parts, sheets_xml = {}, ""
    relationships_xml = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/texts.xml"/>'
    for part_no, (name, rows) in zip(range(len(sheets), 0, -1), sheets):
        rows_xml = "".join(
            render_row(row_no, cells) for row_no, cells in enumerate(rows, 1)
        )
        parts[f"xl/tabs/{part_no}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="t{part_no}"/>'
        relationships_xml += f'<Relationship Id="t{part_no}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="tabs/{part_no}.xml"/>'
    strings_xml = "".join(
        f"<si><r><t>{escape(text[:1])}</t></r><r><t>{escape(text[1:])}</t></r></si>"
        for text in shared_strings
    )
    parts["xl/texts.xml"] = f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_RELATIONSHIPS_NS}">{relationships_xml}</Relationships>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def envelope(file_bytes: bytes, **fields: object) -> str:
    return json.dumps({"archivo": base64.b64encode(file_bytes).decode()} | fields)


def download(
    download_no: int,
    body: str | None,
    feed: int = 1,
    received_hour: int | None = None,
    **overrides,
) -> dict:
    received_at = NOON + timedelta(
        hours=download_no if received_hour is None else received_hour
    )
    key_columns = {
        "download_id": download_no,
        "feed_id": feed,
        "round_no": 1,
        "dept": "8",
    }
    return key_columns | {"received_at": received_at, "body": body} | overrides


def make_point_page(page_id: int, points: list[tuple], year: int = 2025) -> dict:
    """Build a GeoJSON page of the site layer from (locality, site number, coordinates) tuples."""
    features = [
        {
            "properties": {"IdLoc": locality, "Reci": site_no},
            "geometry": coordinates and {"type": "Point", "coordinates": coordinates},
        }
        for locality, site_no, coordinates in points
    ]
    return {
        "page_id": page_id,
        "layer_year": year,
        "layer_name": "recintos",
        "body": json.dumps({"features": features}),
    }


def make_square_topology(codes: list[str | None]) -> dict:
    """Build a TopoJSON topology with a row of unit squares starting at the origin; adjacent squares share an arc."""
    vertical_arcs = [[[x, 0], [x, 1]] for x in range(len(codes) + 1)]
    horizontal_arcs = [
        arc
        for x in range(len(codes))
        for arc in ([[x, 1], [x + 1, 1]], [[x + 1, 0], [x, 0]])
    ]
    shapes = [
        {
            "type": "Polygon",
            "arcs": [
                [
                    x,
                    len(vertical_arcs) + 2 * x,
                    ~(x + 1),
                    len(vertical_arcs) + 2 * x + 1,
                ]
            ],
        }
        | {"properties": {"municipio": code}}
        for x, code in enumerate(codes)
    ]
    return {
        "arcs": vertical_arcs + horizontal_arcs,
        "objects": {"shapes": {"geometries": shapes}},
    }


def make_boundary_document(topology: dict, name: str = "municipios") -> dict:
    return {"doc_name": name, "doc_kind": "topology", "body": json.dumps(topology)}
