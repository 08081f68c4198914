"""End-to-end tests for the refresh pipeline, from workbooks and map pages to map layers."""

from pathlib import Path

import pytest

from ballotgrid.model import STATION_HEADERS
from ballotgrid.plans.refresh import full_refresh
from tests.builders import (
    make_boundary_document,
    download,
    envelope,
    make_point_page,
    make_square_topology,
    make_six_station_election,
    workbook,
)
from tests.support import stored, values


@pytest.fixture
def landed(tables) -> str:
    election = make_six_station_election((1, "gobernador"))
    parties = list(dict.fromkeys(row["party"] for row in election["tallies"]))
    headers = sorted(STATION_HEADERS, key=lambda header: header != "CodigoMesa")
    rows = [headers + parties, ["TOTAL"]]
    for station in election["turnout"]:
        votes = [
            row["votes"]
            for row in election["tallies"]
            if row["station"] == station["station"]
        ]
        rows.append(
            [station.get(STATION_HEADERS[header]) for header in headers] + votes
        )
    downloads = [
        download(1, envelope(workbook([("Gobernador(a)", rows), ("Alcalde", rows)]))),
        download(2, envelope(workbook([("Gobernador(a)", rows)])), feed=2, round_no=2),
    ]
    points = [
        (point["locality"], point["site_no"], [point["x"], point["y"]])
        for point in election["site_points"]
    ]
    boundary_doc = make_boundary_document(make_square_topology(["080101", "080102"]))
    return tables(
        downloads=downloads,
        geo_pages=[make_point_page(1, points)],
        base_docs=[boundary_doc],
    )


def test_refresh_starts_new_run_after_completed_run(spark, tables, landed, out):
    assert set(values(full_refresh(spark, tables(), out), "run_no", "row_count")) == {
        (1, 0)
    }
    run_log = values(full_refresh(spark, landed, out), "run_no", "row_count")
    assert all(run_no == 2 and row_count > 0 for run_no, row_count in run_log)
