"""Tests for published map features and map view options."""

import json
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from ballotgrid.operators.geography import AreaFilter
from ballotgrid.plans.maps.layers import (
    MapView,
    municipal_site_layer,
    municipal_territory_layer,
    site_layer,
    territory_layer,
)
from ballotgrid.plans.maps.places import area_selector_lists
from ballotgrid.plans.maps.published import (
    department_share_extract,
    party_strength_map,
    read_bundle_sites,
)
from ballotgrid.plans.results.governor import site_geojson_export
from tests.builders import (
    make_boundary_document,
    make_square_topology,
    make_six_station_election,
)
from tests.support import (
    assert_same_rows,
    query_reference_rows,
    stored,
    read_table_rows,
    values,
    read_output_json,
)


@pytest.fixture
def published(tables) -> str:
    def make_site_entry(municipality: str, valid_votes: int) -> dict:
        return {
            "municipio": municipality,
            "voto_valido": valid_votes,
            "voto_nulo": valid_votes,
            "habilitados": 400,
            "x": 1,
            "y": 2,
        }

    shares = {
        "scopes": {"80101": {"Ñu": 0.3, "C": 0.7}},
        "recintos": {
            "7.1": {"Ñu": 0.4, "B": 0.6, "C": "junk"},
            "7.10": {"Ñu": 1.0},
            "7.2": 5,
        },
    }
    sites = {
        "7.1": make_site_entry("080101", 100),
        "7.10": make_site_entry("80102", 60),
        "7.2": None,
    }
    bundle = {"bundle_id": 1, "contest": "gobernador", "sites_json": json.dumps(sites)}
    bundles = [
        bundle | {"shares_json": json.dumps(shares)},
        bundle | {"bundle_id": 2, "sites_json": '{"7.1": {'},
    ]
    return tables(
        map_bundles=bundles,
        base_docs=[
            make_boundary_document(make_square_topology(["080101", "080102", "099999"]))
        ],
    )


def test_unreadable_documents_are_reported(spark, published, out):
    sites_df = read_bundle_sites(spark, published, out)
    assert values(sites_df, "site", "cast_votes") == [
        ("7.1", 200),
        ("7.10", 120),
        ("7.2", 0),
    ]
    reported = stored(
        out / "published/unreadable_documents", "bundle_id", "document", "reason"
    )
    assert reported == [(2, "shares_json", "missing"), (2, "sites_json", "not_object")]


def test_site_feature_includes_party_detail(spark, published, out):
    site_layer(
        spark,
        published,
        out,
        view=MapView(party="Ñu", area=AreaFilter(municipality="80101")),
    )
    (feature,) = read_output_json(out / "layers/sites/contest=gobernador/dept=8")
    assert (feature["type"], feature["geometry"]) == (
        "Feature",
        {"type": "Point", "coordinates": [1, 2]},
    )
    expected = {
        "codigo": "7.1",
        "ganador_sigla": "B",
        "partido_ganador_scope": "Ñu",
        "partido": 0.4,
        "invalido": 0.5,
    }
    assert (
        feature["properties"].items()
        >= (expected | {"provincia_nombre": "Ribera", "voto_blanco": None}).items()
    )
    assert json.loads(feature["properties"]["partidos_detalle_json"]) == [
        {"sigla": "B", "porcentaje": 0.6, "votos": 60},
        {"sigla": "Ñu", "porcentaje": 0.4, "votos": 40},
    ]


def test_site_layer_includes_published_and_selected_winners(spark, published):
    layer_df = municipal_site_layer(
        spark, published, contest="gobernador", view=MapView(winner="ñu")
    )
    assert values(layer_df, "site", "area_winner", "winner") == [
        ("7.1", "C", "NU"),
        ("7.10", None, "NU"),
    ]


def test_filtered_territory_layer_keeps_full_province_totals(spark, published, out):
    territory_layer(
        spark,
        published,
        out,
        view=MapView(party="Ñu", area=AreaFilter(municipality="80101")),
    )
    municipality, province = read_output_json(
        out / "layers/territories/contest=gobernador"
    )
    assert municipality["id"] == province["id"] == "territorio-80101"
    assert municipality["geometry"] == {
        "type": "MultiPolygon",
        "coordinates": [[[[0, 0], [0, 1], [1, 1], [1, 0], [0, 0]]]],
    }
    assert (
        municipality["properties"].items()
        >= {"nivel": "municipio", "ganador_sigla": "B", "partido": 0.4}.items()
    )
    expected = {
        "nivel": "provincia",
        "ganador_sigla": "NU",
        "partido": 0.625,
        "voto_valido": 160,
        "validos": 0.2,
    }
    assert province["properties"].items() >= expected.items()


def test_municipal_feature_includes_summary(spark, tables, out):
    boundary_docs = [make_boundary_document(make_square_topology(["080102"]))]
    municipal_territory_layer(
        spark,
        tables(base_docs=boundary_docs, **make_six_station_election((1, "alcalde"))),
        out,
    )
    mayor, council = (
        feature["properties"]
        for feature in read_output_json(out / "layers/municipal_territories")
    )
    assert json.loads(mayor["partidos_detalle_json"])[0] == {
        "sigla": "ALFA",
        "porcentaje": 0.625,
        "votos": 25,
    }
    assert (
        council.items()
        >= {
            "partidos_detalle_json": "[]",
            "habilitados": None,
            "invalido": None,
        }.items()
    )


def test_party_strength_accepts_custom_party_and_area_filter(spark, published):
    strength_df = party_strength_map(
        spark, published, " ñu", {"one": AreaFilter(dept="8", municipality="80102")}
    )
    assert values(strength_df) == [("one", "gobernador", "80102", 1.0, 0.625)]


def test_department_extract_preserves_site_entries(spark, published, out):
    department_share_extract(spark, published, out)
    units = stored(
        out / "published/extracts/dept=8/contest=gobernador", "unit_code", "valid_votes"
    )
    assert units == [("7.1", 100), ("7.10", 60), ("80101", None)]


def test_area_selector_lists_use_spanish_collation(spark, election):
    area_names = {
        row["area_code"]: row["area_name"] for row in read_table_rows(election, "areas")
    }

    def spanish_sort_key(code: str) -> tuple:
        normalized = unicodedata.normalize(
            "NFD", area_names.get(code, "").lower()
        ).replace("ñ", "n~")
        return re.sub("[̀-ͯ]", "", normalized), code

    codes_by_round_and_dept = defaultdict(set)
    for row in query_reference_rows("turnout_rows", election):
        codes_by_round_and_dept[row["round_no"], row["dept"]].add(row["municipality"])
    expected = []
    for (round_no, dept), codes in codes_by_round_and_dept.items():
        provinces = sorted({code[:3] for code in codes})
        province_counts = Counter()
        for rank, code in enumerate(sorted(codes, key=spanish_sort_key), 1):
            province_counts[code[:3]] += 1
            expected.append(
                {
                    "round_no": round_no,
                    "dept": dept,
                    "municipality": code,
                    "province": code[:3],
                    "name_rank": rank,
                }
                | {
                    "province_label": area_names.get(
                        code[:3], f"Provincia {code[1:3]}"
                    ),
                    "rank_in_province": province_counts[code[:3]],
                }
                | {
                    "municipality_label": area_names.get(code, code),
                    "province_rank": provinces.index(code[:3]) + 1,
                }
            )
    assert_same_rows(area_selector_lists(spark, election), expected)
