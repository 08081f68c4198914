"""Generator for a synthetic election dataset with frequent edge cases.

Counts are small, so ties, zeros and negative totals are common. Keys are duplicated and conflicting, and
files and documents are deliberately corrupted in every way that the jobs must handle.
"""

import base64
import json
import math
import random
from datetime import timedelta

from ballotgrid.model import (
    ADMIN_COLUMNS,
    ADMIN_HEADERS,
    COUNT_COLUMNS,
    COUNT_FIELDS,
    STATION_HEADERS,
)
from ballotgrid.sources.archive import PLACE_HEADERS
from tests.builders import (
    AREAS,
    make_boundary_document,
    csv_line,
    download,
    make_file_lines,
    make_live_row,
    place,
    make_point_page,
    make_square_topology,
    make_tally_rows,
    workbook,
)

PARTIES = [
    "Z.P.",
    "ALFA",
    "Alfa ",
    "UNIÓN ZAFREL",
    "unión  zafrel",
    'A, "B" | C',
    "ÑU",
    "K",
    "L",
    "M",
]
NAMES = [None, "Escuela", "ESCUELA ", ' Núcleo, "Sur"', "a\\b|c", ""]
MUNICIPALITIES = [
    "80101",
    "80102",
    "80103",
    "80201",
    "20101",
    "20102",
    "20201",
    "40101",
    "50101",
]
SITES = [
    f"{locality}.{site_no}" for locality in (7, 71, 72, 73) for site_no in (1, 2, 10)
]
RACES = (
    [(1, "gobernador")] * 3
    + [(2, "gobernador"), (1, "alcalde"), (1, "concejales")] * 2
    + [(1, "sindico")]
)
COUNTS = [None, -3, -1, 0, 0, 0, 1, 1, 1, 2, 2, 3, 16]
CELLS = [None, 0, 0, 1, 1, 2, 3, -2, 12.0, "7", "s/d", " 4", 2.5, "1" * 19]
TIMESTAMPS = [
    "2025-03-09 02:30:00",
    "  2025-03-10T08:05:59.9Z ",
    "2025-02-30 10:00:00",
    "ayer",
    "",
    " ",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    turnout, tallies = _random_turnout_and_tallies(rng)
    return {
        "turnout": turnout,
        "tallies": tallies,
        "live_counts": _random_live_counts(rng),
        "site_points": _random_site_points(rng),
        "downloads": [_random_download(rng, download_id) for download_id in range(60)],
        "file_lines": make_file_lines(
            _random_count_files(rng) | _random_history_files(rng)
        ),
        "geo_pages": _random_geo_pages(rng),
        "map_bundles": [_random_bundle(rng, bundle_id) for bundle_id in range(24)],
        "areas": _make_areas(),
        "party_labels": _random_party_labels(rng),
        "base_docs": _make_base_docs(),
    }


def _random_subset(rng: random.Random, items: list, min_size: int = 0) -> list:
    return rng.sample(items, rng.randint(min_size, len(items)))


def _maybe_corrupt(rng: random.Random, text: str) -> str | None:
    return rng.choice(
        [text] * 18
        + [None, "", text[:-1], text[:40], text + "}", f"[{text}]", "<html>", "{}", "7"]
    )


def _random_station(rng: random.Random) -> dict:
    round_no, contest = rng.choice(RACES)
    names = {
        name: rng.choice(NAMES) for name in ADMIN_COLUMNS if name.endswith("_name")
    }
    station_no = rng.randrange(40)
    site = SITES[station_no % len(SITES)] if rng.random() < 0.9 else rng.choice(SITES)
    municipality = rng.choice(MUNICIPALITIES + ["80101"] * 3)
    return place(
        station_no, site, municipality, round_no=round_no, contest=contest, **names
    )


def _random_turnout_and_tallies(rng: random.Random) -> tuple[list[dict], list[dict]]:
    turnout, tallies = [], []
    for _ in range(600):
        station = _random_station(rng)
        # In council races, a party's column position varies between tally sheets.
        ballot = (
            rng.sample(PARTIES, 4) if station["contest"] == "concejales" else PARTIES
        )
        rows = _random_subset(
            rng,
            make_tally_rows(station, {party: rng.choice(COUNTS) for party in ballot}),
        )
        valid_votes = sum(row["votes"] or 0 for row in rows)
        consistent_counts = dict(
            zip(
                COUNT_COLUMNS,
                [
                    valid_votes + rng.randint(3, 6),
                    valid_votes,
                    1,
                    2,
                    valid_votes + 3,
                    valid_votes,
                    valid_votes + 3,
                ],
            )
        )
        turnout_row = station | {
            name: rng.choice(COUNTS) if rng.random() < 0.1 else consistent_counts[name]
            for name in consistent_counts
        }
        turnout += [turnout_row] * rng.choice([0, 1, 1, 1, 2])
        tallies += rows * rng.choice([1, 1, 1, 2])
    rng.shuffle(tallies)
    return turnout, [
        row for row in tallies if (row["round_no"], row["dept"]) != (2, "4")
    ]


def _random_live_counts(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        station = _random_station(rng) | {"station": rng.randrange(6), "locality": 7}
        station |= {"registered": rng.choice(COUNTS), "cast_votes": rng.choice(COUNTS)}
        votes = {
            party: rng.choice(COUNTS)
            for party in _random_subset(rng, [*PARTIES[:3], None])
        }
        row = make_live_row(
            station,
            rng.choice([-10, 0, 1]),
            rng.choice([0, 5]),
            rng.choice([votes] * 5 + [None]),
        )
        rows += [
            row | {"received_at": row["received_at"] - timedelta(seconds=0.25)}
        ] * rng.choice([1, 1, 2])
    return rows


def _random_site_points(rng: random.Random) -> list[dict]:
    def random_coordinate(upper_bound: float) -> float | None:
        return rng.choice(
            [rng.uniform(-0.1, upper_bound)] * 9 + [None, math.nan, -math.inf]
        )

    return [
        place(0, rng.choice(SITES))
        | {"point_id": n, "x": random_coordinate(4), "y": random_coordinate(1.1)}
        for n in range(36)
    ]


def _random_cell(rng: random.Random, header: str) -> object:
    if header.startswith("Nombre"):
        return rng.choice(NAMES)
    is_code = header.startswith("Codigo") and rng.random() < 0.95
    return rng.choice([1, 2, "02"]) if is_code else rng.choice(CELLS)


def _random_rows(
    rng: random.Random, header: list[str], misfits: float = 0.2
) -> list[list]:
    rows = [header]
    for _ in range(rng.choice([0, 3, 8, 8])):
        row = [_random_cell(rng, name) for name in header]
        rows.append(
            rng.choice([[], row[:-1], [*row, 5], header, rows[-1]])
            if rng.random() < misfits
            else row
        )
    return rows


def _random_download(rng: random.Random, download_id: int) -> dict:
    def random_block() -> list[list]:
        known_headers = [
            name for name in [*STATION_HEADERS, "Descripcion"] if name != "CodigoMesa"
        ]
        names = (
            _random_subset(rng, known_headers, 16)
            + _random_subset(rng, PARTIES[:6])
            + rng.choice([[]] * 5 + [["K", "K"]])
        )
        header, *rows = _random_rows(
            rng, ["CodigoMesa", *rng.sample(names, len(names))]
        )
        return [rng.choice([header, [*header[:3], None, "", *header[3:]]]), *rows]

    titles = _random_subset(
        rng, ["Gobernador(a)", "GOBERNADOR/A ", "Alcalde", "Síndico & <Co>"], 1
    )
    sheets = [
        (
            title,
            [["Acta"], []]
            + [row for _ in range(rng.randrange(4)) for row in random_block()],
        )
        for title in titles
    ]
    xlsx_bytes = workbook(sheets, inline=rng.random() < 0.5)
    encoded = base64.b64encode(
        rng.choice([xlsx_bytes] * 8 + [xlsx_bytes[:300], b"plain text"])
    ).decode()
    fields = rng.choice(
        [{"archivo": encoded}] * 4
        + [
            {"archivo": encoded, "data": "none"},
            {"archivo": "", "data": {"archivo": encoded}},
        ]
        + [
            {"archivo": "!!", "data": {"archivo": encoded}},
            {"archivo": None, "data": []},
        ]
    )
    body = _maybe_corrupt(
        rng, json.dumps(fields | {"fecha": rng.choice([*TIMESTAMPS, None, 17])})
    )
    return download(
        download_id,
        body,
        rng.randrange(4),
        rng.randrange(3),
        round_no=rng.choice([1, 2]),
    )


def _random_count_files(rng: random.Random) -> dict[str, list[str]]:
    files = {}
    for directory in (
        f"counts/{batch}/{round_no}"
        for batch in ("a", "b c", "d")
        for round_no in (1, 2)
    ):
        department_dirs = [
            f"{directory}/{name}"
            for name in _random_subset(rng, ["rio-ocho", "dos", "cuatro", "Dos"], 2)
        ]
        for parent_dir in [directory, *department_dirs]:
            for name in _random_subset(rng, ["timestamp", "timestamp.txt"]):
                files[f"{parent_dir}/{name}"] = [
                    rng.choice(TIMESTAMPS),
                    "2030-01-01 00:00:00",
                ]
        for department_dir in department_dirs:
            for contest in _random_subset(
                rng, ["alcalde", "gobernador-a", "gobernador_a", "sindico"], 2
            ):
                headers = {
                    "participacion": list(STATION_HEADERS),
                    "validos": [*ADMIN_HEADERS, *_random_subset(rng, PARTIES)],
                }
                for name, header in headers.items():
                    lines = rng.choice(
                        [list(map(csv_line, _random_rows(rng, header)))] * 12
                        + [["<html>", "502"]]
                    )
                    files[
                        f"{department_dir}/{contest}/{name}.{rng.choice(['csv'] * 7 + ['bak'])}"
                    ] = lines
    return files


def _random_history_files(rng: random.Random) -> dict[str, list[str]]:
    files = {"history/a/1/notas.txt": ["Codigo MESA|K", "1|2"]}
    for batch in "abcde":
        for subprocess in (1, 2, 3, 4, 99):
            place_headers = rng.choice(
                [_random_subset(rng, list(PLACE_HEADERS), 9)] * 7
                + [[], ["Nombre MESA"]]
            )
            header = place_headers + _random_subset(
                rng, [*PARTIES[:6], "VALIDOS", "NULOS"], 1
            )
            rows = _random_rows(rng, rng.sample(header, len(header)), misfits=0.15)
            files[f"history/{batch}/{subprocess}/votos_totales.csv"] = [
                csv_line(row, "|") for row in rows
            ]
    return files


def _random_geo_pages(rng: random.Random) -> list[dict]:
    def random_position() -> list[float]:
        return [round(rng.uniform(-9, 9), 7), rng.randrange(5)]

    def random_feature() -> dict:
        ring = [random_position() for _ in range(4)]
        shapes = [("Point", random_position())] * 3 + [
            ("Polygon", [ring, ring[:3]]),
            ("MultiPolygon", [[ring], [ring]]),
        ]
        geometry = rng.choice(
            [
                None,
                *(
                    {"coordinates": coordinates, "type": geometry_type}
                    for geometry_type, coordinates in shapes
                ),
            ]
        )
        properties = {
            "IdLoc": rng.choice([7, 7, 8, None]),
            "Reci": rng.choice([1, 10, None]),
            "C_UT": "080101",
        }
        return {
            "geometry": geometry,
            "properties": rng.choice([properties] * 6 + [None, {}]),
        }

    return [
        make_point_page(page_id, [], rng.choice([2020, 2025, 2025]))
        | {
            "body": _maybe_corrupt(
                rng,
                json.dumps(
                    {"features": [random_feature() for _ in range(rng.randrange(6))]}
                ),
            )
        }
        for page_id in range(40)
    ]


def _random_bundle(rng: random.Random, bundle_id: int) -> dict:
    def random_shares() -> dict:
        return {
            party: rng.choice([0, 0.0001, 0.25, 0.25, 0.145, 1])
            for party in _random_subset(rng, [*PARTIES[:5], " "])
        }

    def random_site_entry() -> dict:
        fields = {
            field: rng.choice([0, 2, 10, 100, 100, 2.5, 0.4, "7", -1, "s/d", None])
            for field in COUNT_FIELDS
        }
        fields |= {
            axis: rng.choice([-1.25, 3, 0.5, 0.5, 0.5, None, "2"]) for axis in "xy"
        }
        fields["municipio"] = rng.choice(
            [*MUNICIPALITIES, 80101, "020101", "99901", "000", None]
        )
        return {
            name: value for name, value in fields.items() if rng.random() < 0.95
        } | {"recinto": rng.choice(NAMES)}

    shares_document = {
        "partidos": rng.choices(PARTIES[:6], k=6),
        "scopes": {
            code: random_shares()
            for code in _random_subset(
                rng, ["8", "02", "5", "9", "801", "080101", "20102", "89999"]
            )
        },
        "recintos": {site: random_shares() for site in _random_subset(rng, SITES, 6)},
    }
    return {
        "bundle_id": bundle_id,
        "contest": rng.choice(["gobernador", "gobernador", "alcalde", "sindico"]),
        "sites_json": _maybe_corrupt(
            rng,
            json.dumps(
                {site: random_site_entry() for site in _random_subset(rng, SITES, 6)}
            ),
        ),
        "shares_json": _maybe_corrupt(rng, json.dumps(shares_document)),
    }


def _make_areas() -> list[dict]:
    names = {"80103": "nube", "20101": "Ávila", "20102": "avila", "40101": "Sur"}
    municipalities = [
        {"area_code": code, "area_level": "municipality", "area_name": names[code]}
        for code in names
    ]
    department = {
        "area_code": "4",
        "area_level": "department",
        "area_name": "Cuatro",
        "slug": "cuatro",
    }
    return [
        *AREAS,
        *municipalities,
        department | {"finalist_a": "ALFA", "finalist_b": "NADIE"},
    ]


def _random_party_labels(rng: random.Random) -> list[dict]:
    return [
        {"party": party, "dept": dept, "party_label": party.title()}
        | {
            name: rng.choice([None, f"{name} {dept} {party} "])
            for name in ("candidate", "color", "photo")
        }
        for dept in "248"
        for party in _random_subset(rng, PARTIES, 5)
    ]


def _make_base_docs() -> list[dict]:
    def make_process(process_id: int, name: str, *subprocesses: dict) -> dict:
        return {
            "id_proceso_electoral": process_id,
            "nombre_proceso_electoral": name,
            "sub_procesos": subprocesses,
        }

    def make_subprocess(
        subprocess_id: int, name: str = "Alcaldías", **extra_fields: str
    ) -> dict:
        return {"id_sub_proceso": subprocess_id, "nom_sub_proceso": name} | extra_fields

    municipal_processes = [
        make_process(
            1,
            "Elección 2015 ",
            make_subprocess(1),
            make_subprocess(2, "Concejo  Único", estado="abierto"),
        ),
        make_process(
            2, "Elección 2021", make_subprocess(3), make_subprocess(5, "Perdido")
        ),
        make_process(3, "Vacío"),
    ]
    catalog = [
        {
            "id_agrupacion_proceso": 1,
            "nom_agrupacion_proceso": "Elecciones Municipales",
            "estado": "cerrado",
        }
        | {"proceso_electorals": municipal_processes},
        {
            "id_agrupacion_proceso": 2,
            "proceso_electorals": [make_process(4, "2019", make_subprocess(4))],
        },
        {"id_agrupacion_proceso": 3, "proceso_electorals": []},
    ]

    topology = make_square_topology(
        ["080101", "80102", "020101", None, "80103", "80201", "20102", "40101", "99901"]
    )
    shapes = topology["objects"]["shapes"]["geometries"]
    hole_arc_index = len(topology["arcs"])
    topology["arcs"].append([[0.1, 0.1], [0.9, 0.2], [0.5, 0.9], [0.1, 0.1]])
    shapes[0]["arcs"].append([hole_arc_index])
    shapes[6] |= {
        "type": "MultiPolygon",
        "arcs": [shapes[6]["arcs"], [[~hole_arc_index]]],
    }
    shapes.append({"type": None, "properties": {"municipio": 20101}})
    for shape, department in zip(shapes, [8, "02", None, 4]):
        shape["properties"]["departamento"] = department
    topology["objects"]["borders"] = {"geometries": shapes[:1]}
    return [
        {"doc_name": "catalog", "doc_kind": "catalog", "body": json.dumps(catalog)},
        make_boundary_document(topology),
        make_boundary_document(
            topology | {"transform": {"scale": [0.5, 0.1], "translate": [-65, -15]}},
            "stepped",
        ),
        make_boundary_document({"objects": {}, "arcs": []}, "bare"),
    ]
