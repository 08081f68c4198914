"""Business rule tests for landed files, the archive, boundaries and map documents, using hand-calculated values."""

import json

import pyarrow.parquet as pq
import pytest

from ballotgrid.model import ADMIN_HEADERS, STATION_HEADERS
from ballotgrid.plans.ingest import count_files, geometry, history
from ballotgrid.plans.maps import places, published
from tests.builders import (
    make_boundary_document,
    make_file_lines,
    make_map_bundle,
    place,
    make_square_topology,
    make_tally_rows,
)
from tests.support import stored, values

TURNOUT = ",".join(STATION_HEADERS)
VOTES = ",".join(ADMIN_HEADERS)


def line(section: int, site_no: int, count_fields: str) -> str:
    return f'1,Ribera,{section},"Villa, Alta",10,,{site_no},Escuela,7,1,{count_fields}'


@pytest.fixture
def folders(tables) -> str:
    files = {
        "a/1/rio-ocho/alcalde/participacion.csv": [
            TURNOUT,
            line(2, 1, "12.0,s/d,0,0,9,0,0"),
            line(2, 1, "1"),
        ],
        "a/1/rio-ocho/alcalde/validos.csv": [
            f"{VOTES},C,Z,B",
            line(2, 1, "s/d,3,4"),
            line(2, 9, "50,0,0"),
        ],
        "b/1/rio-ocho/alcalde/participacion.csv": [
            TURNOUT,
            line(1, 1, "8,0,0,0,1,0,0"),
        ],
        "b/1/rio-ocho/alcalde/validos.csv": [f"{VOTES},Z", line(1, 1, "1")],
        "a/1/rio-ocho/gobernador-a/validos.csv": [f"{VOTES},A"],
        "a/1/rio-ocho/gobernador_a/participacion.csv": [
            TURNOUT,
            line(1, 1, "5,0,0,0,0,0,0"),
        ],
        "a/1/rio-ocho/gobernador_a/validos.csv": [f"{VOTES},A"],
        "a/1/dos/alcalde/validos.csv": [f"{VOTES},A", line(1, 1, "1")],
        "a/1/nowhere/other/participacion.csv": [TURNOUT, line(1, 1, "3,0,0,0,0,0,0")],
    }
    return tables(
        file_lines=make_file_lines(
            {f"counts/{path}": lines for path, lines in files.items()}
        )
    )


def test_turnout_reader_casts_types_and_derives_keys_from_path(spark, folders):
    columns = (
        "registered",
        "reported_valid",
        "contest",
        "municipality",
        "municipality_name",
        "locality_name",
    )
    assert values(count_files.read_turnout_files(spark, folders), *columns) == [
        (3, 0, None, None, "Villa, Alta", None),
        (5, 0, "gobernador", "80101", "Villa, Alta", None),
        (8, 0, "alcalde", "80101", "Villa, Alta", None),
        (12, None, "alcalde", "80102", "Villa, Alta", None),
    ]


def test_csv_results_combine_batches_and_break_ties_by_leftmost_column_in_any_batch(
    spark, folders
):
    results_df = count_files.results_from_csv_folders(spark, folders)
    assert values(results_df) == [("alcalde", "8", "80101", 1, 8, 10, 20, "Z", 0.5)]


def test_complete_folder_with_alternate_spelling_is_preferred_over_incomplete_folder(
    spark, folders
):
    folders_df = (
        count_files.contest_folders(spark, folders)
        .where("batch = 'a'")
        .drop("batch", "round_no")
    )
    assert values(folders_df) == [
        ("2", "alcalde", "incomplete", None, None, None),
        ("2", "concejales", "missing", None, None, None),
        ("2", "gobernador", "missing", None, None, None),
        ("8", "alcalde", "complete", "alcalde", 2, 2),
        ("8", "concejales", "missing", None, None, None),
        ("8", "gobernador", "complete", "gobernador_a", 1, 0),
    ]


@pytest.fixture
def archive(tables) -> str:
    def make_process(process_id: int, name: str | None, *subprocesses: dict) -> dict:
        return {
            "id_proceso_electoral": process_id,
            "nombre_proceso_electoral": name,
            "sub_procesos": subprocesses,
        }

    def make_subprocess(subprocess_id: int, name: str, **extra_fields: str) -> dict:
        return {"id_sub_proceso": subprocess_id, "nom_sub_proceso": name} | extra_fields

    processes = [
        make_process(
            10,
            "Elección 2015 ",
            make_subprocess(1, "Alcaldías"),
            make_subprocess(2, "Concejo Único", estado="anulado"),
        ),
        make_process(11, None, make_subprocess(3, "Sin año")),
        make_process(12, "Elección 2030"),
    ]
    category = {
        "id_agrupacion_proceso": 5,
        "nom_agrupacion_proceso": "Elecciones Municipales",
        "estado": "activo",
    }
    catalog = [
        category | {"proceso_electorals": processes},
        {"id_agrupacion_proceso": 6, "proceso_electorals": []},
    ]
    files = {
        "a/1": [
            "Codigo MUNICIPIO|Codigo DEPARTAMENTO|Ñu|B|VALIDOS",
            "080101|08|3|3.0|99",
            "",
            "0|08|2",
        ],
        "b/1": ["Codigo MUNICIPIO|B", "080101|1|1"],
        "c/1": ["Nombre MESA|B"],
        "a/3": ["Codigo MESA|B", "1|4"],
        "a/9": ["<html>"],
    }
    return tables(
        base_docs=[
            {"doc_name": "catalog", "doc_kind": "catalog", "body": json.dumps(catalog)}
        ],
        file_lines=make_file_lines(
            {
                f"history/{path}/votos_totales.csv": lines
                for path, lines in files.items()
            }
        ),
        tallies=make_tally_rows(
            place(1, contest="alcalde"), {"NU": 1, "C": 3, "B": -2}
        ),
    )


def test_flatten_catalog_prefers_most_deeply_nested_value(spark, archive):
    columns = ("subprocess_id", "status", "election_year", "file_name", "is_municipal")
    assert values(history.flatten_catalog(spark, archive), *columns) == [
        (1, "activo", "2015", "alcaldías", True),
        (2, "anulado", "2015", "concejo_único", True),
        (3, "activo", None, "sin_año", True),
    ]


def test_catalog_counts_exclude_entries_without_children(spark, archive):
    assert values(history.catalog_counts(spark, archive)) == [(1, 2, 3, 2, 1)]


def test_history_file_report_assigns_first_matching_status(spark, archive):
    assert [row[2:] for row in values(history.history_file_report(spark, archive))] == [
        ("Alcaldías", "ok", "municipio, departamento", 3, 2),
        ("Sin año", "ok", "mesa", 1, 1),
        (None, "no_place_column", None, None, None),
        ("Alcaldías", "long_line", None, None, None),
        ("Alcaldías", "empty", "", 1, 0),
    ]


def test_history_keeps_rows_with_null_election_year(spark, archive):
    null_year_df = history.history_long(spark, archive).where("election_year IS NULL")
    assert values(null_year_df, "subprocess", "mesa", "opcion", "conteo") == [
        ("sin_año", "1", "B", 4)
    ]


def test_history_winners_ignore_totals_malformed_files_and_rows_without_code(
    spark, archive
):
    assert values(history.history_winners(spark, archive)) == [
        (1, "80101", "2015", 6, "Ñu", 0.5)
    ]


def test_party_trend_normalizes_party_names(spark, archive):
    assert values(history.history_party_trend(spark, archive).drop("dept")) == [
        ("2015", "B", 3, 0.375, None, None),
        ("2015", "NU", 5, 0.625, None, None),
        ("2025", "C", 3, 0.75, "2015", 0),
        ("2025", "NU", 1, 0.25, "2015", 0.625),
    ]


def test_territory_with_conflicting_code_and_property_is_assigned_to_both_departments(
    spark, tables
):
    topology = make_square_topology(["080101", "080102", None, "099999"])
    for shape, dept in zip(
        topology["objects"]["shapes"]["geometries"], ("08", 2, None, None)
    ):
        shape["properties"]["departamento"] = dept
    territories_df = geometry.department_territories(
        spark, tables(base_docs=[make_boundary_document(topology)])
    )
    assert values(territories_df) == [
        ("2", 2, "80102", "property"),
        ("8", 1, "80101", "both"),
        ("8", 2, "80102", "code"),
    ]


def test_site_outside_its_municipality_is_matched_against_other_municipalities(
    spark, tables
):
    points = [
        {"point_id": i, "locality": 1, "site_no": i, "x": i + 0.5, "y": 0.5}
        for i in range(3)
    ]
    boundary_doc = make_boundary_document(make_square_topology(["080101", "080102"]))
    tables_dir = tables(
        turnout=[place(i, f"1.{i}") for i in range(4)],
        site_points=points,
        base_docs=[boundary_doc],
    )
    misplaced_df = places.sites_outside_territory(spark, tables_dir)
    assert values(misplaced_df, "site", "found_in") == [("1.1", "80102"), ("1.2", None)]


@pytest.fixture
def bundles(tables) -> str:
    sites = {
        "1.1": {
            "municipio": "080101",
            "voto_valido": "9.5",
            "voto_nulo": 2,
            "habilitados": 20.5,
        },
        "1.2": {"municipio": 80102, "voto_valido": 10, "voto_emitido": 15},
        "1.3": {"municipio": "80102", "voto_valido": 100, "habilitados": "s/d"},
        "2.1": {"municipio": "20101", "voto_valido": -5, "habilitados": 0},
    }
    shares = {
        "partidos": ["C", "B", "ñu", "B", "D", "E"],
        "scopes": {"02": {"E": 0.5, "D": 0.5}, "80101": {"B": 0.1, "C": 0}},
        "recintos": {
            "1.1": {"ñu": 0.25, "B": 0.5, "NU": 0.25, "C": 0},
            "1.3": {"ñu": 0.02},
            "9.9": {"C": 1},
        },
    }
    labels = [
        {"dept": dept, "party": party, "party_label": party, "color": color}
        for dept, party, color in (
            ("1", "NU", None),
            ("2", "Ñu", "#222222"),
            ("8", "NU", "#888888"),
        )
    ]
    return tables(map_bundles=[make_map_bundle(1, sites, shares)], party_labels=labels)


def test_turnout_rollup_skips_entries_with_non_numeric_registered_voters(
    spark, bundles
):
    provinces_df = published.area_turnout_rollup(spark, bundles).where(
        "area_level = 'province'"
    )
    assert [row[2:] for row in values(provinces_df)] == [
        ("201", 1, 0, 0, 0, 0, 0, None),
        ("801", 2, 20, 0, 2, 27, 21, 20 / 20.5),
    ]


def test_share_rollup_normalizes_party_names_and_breaks_ties_alphabetically(
    spark, bundles
):
    provinces_df = published.area_share_rollup(spark, bundles).where(
        "area_level = 'province'"
    )
    assert [row[2:] for row in values(provinces_df)] == [
        ("801", "B", 5, 0.25, 1),
        ("801", "NU", 5, 0.25, 2),
    ]


def test_area_winner_uses_raw_party_names_and_falls_back_to_department(spark, bundles):
    winners_df = published.area_winner_at_site(spark, bundles).select(
        "area_code", "area_winner", "winner_source"
    )
    assert values(winners_df.distinct()) == [
        ("201", "D", "department"),
        ("20101", "D", "department"),
        ("801", "B", "area"),
        ("80101", "B", "area"),
        ("80102", "ñu", "area"),
    ]


def test_party_detail_breaks_ties_by_document_order_and_uses_color_of_lowest_department_code(
    spark, bundles
):
    assert values(
        published.site_party_detail(spark, bundles).drop("bundle_id", "share")
    ) == [
        ("1.1", 1, "B", 5, "#9E9E9E"),
        ("1.1", 2, "ñu", 3, "#222222"),
        ("1.1", 3, "NU", 3, "#222222"),
        ("1.3", 1, "ñu", 2, "#222222"),
    ]


def test_active_parties_include_only_listed_parties_with_share_in_department(
    spark, bundles
):
    assert values(
        published.active_parties(spark, bundles),
        "dept",
        "party_rank",
        "party",
        "at_site",
        "in_scope",
    ) == [
        ("2", 1, "D", False, True),
        ("2", 2, "E", False, True),
        ("8", 1, "B", True, True),
        ("8", 2, "ñu", True, False),
    ]
