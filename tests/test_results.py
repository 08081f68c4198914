"""Tests for the published documents of a six-station election, using hand-calculated expected values."""

import pytest

from ballotgrid.operators.ballots import STRIP_SLOTS
from ballotgrid.operators.salting import SaltedTable
from ballotgrid.operators.validation import collapse_copies
from ballotgrid.plans.analysis.audit import station_audit, validated_totals
from ballotgrid.plans.ingest.count_files import export_contest_csv, read_tally_files
from ballotgrid.plans.ingest.history import history_long
from ballotgrid.plans.results.governor import governor_site_view, top_parties_legend
from ballotgrid.plans.results.runoff import (
    runoff_party_shares,
    runoff_site_results,
    runoff_summary,
    two_way_projection,
)
from ballotgrid.plans.results.sites import site_party_votes
from tests.builders import place, make_six_station_election, make_tally_rows
from tests.support import (
    assert_matches_reference_sql,
    list_part_files,
    stored,
    read_table_rows,
    values,
    read_output_json,
)


@pytest.fixture
def small(tables) -> str:
    return tables(
        **make_six_station_election(
            (1, "alcalde"), (1, "gobernador"), (2, "gobernador")
        )
    )


def test_governor_view_counts_only_geolocated_sites(spark, small, out):
    governor_site_view(spark, small, out, top={"8": 2})

    (manifest,) = read_output_json(out / "governor_view/manifest")
    assert list(manifest["8"].pop("partidos").items()) == [
        ("Z.P.", 61),
        ("ALFA", 51),
        ("otros", 25),
    ]
    manifest_files = [
        out / "governor_view" / file for file in manifest["8"].pop("archivos")
    ]
    assert manifest_files == list_part_files(out / "governor_view/shards")
    assert manifest == {
        "8": {"nombre": "Río Ocho", "center": [2.33333, 1.33333], "ganador": "Z.P."}
    }
    (shard,) = read_output_json(out / "governor_view/shards/dept=8")
    assert shard["10.10"]["resultados"] == {"Z.P.": 1, "ALFA": 11, "otros": 20}
    assert [site["ganador"] for site in shard.values()] == [
        "Z.P.",
        "BETA - X",
        "Z.P.",
        None,
    ]
    written_at = [
        list_part_files(out / "governor_view" / name)[0].stat().st_mtime
        for name in ("shards", "manifest")
    ]
    assert written_at == sorted(written_at)


def test_runoff_writes_first_round_governor_results_if_missing(spark, small, out):
    runoff_site_results(spark, small, out)
    first_round = stored(
        out / "first_round/site_results", "contest", "site", "scope_winner_share"
    )
    assert first_round == [
        ("gobernador", "10.1", 0.375),
        ("gobernador", "10.10", 0.3438),
        ("gobernador", "11.1", 0.4),
    ]


def test_runoff_summary_and_share_documents(spark, small, out):
    runoff_summary(spark, small, out)
    runoff_party_shares(spark, small, out)
    assert (
        read_output_json(out / "runoff/departments")[0]["8"]["gobernador"]["nombre"]
        == "ALFA"
    )
    (municipalities,) = read_output_json(out / "runoff/municipalities")
    assert municipalities["80102"] == {
        "nombre_municipio": "Villa 80102",
        "departamento": "Río Ocho",
    }
    (shares,) = read_output_json(out / "runoff/shares/dept=8")
    assert shares["partidos"] == ["ALFA", "Z.P.", "BETA - X", "GAMA"]
    assert (shares["scopes"]["8"]["ALFA"], shares["recintos"]["11.2"]) == (0.4342, {})


@pytest.mark.parametrize(
    ("sheets", "expected"),
    [
        (
            [(1, 1, 5), (1, 1, 7), (28, 8, 36), (0, 0, 8)],
            [(3, 2), (3, 4), (28, 8), (6, 2)],
        ),
        ([(0, 0, 8), (None, 0, 3)], [(4, 4), (1, 2)]),
    ],
)
def test_projection_falls_back_to_department_share_then_even_split(
    spark, tables, sheets, expected
):
    turnout = [
        place(station_no, reported_valid=valid_votes)
        for station_no, (_, _, valid_votes) in enumerate(sheets)
    ]
    tallies = [
        row
        for i, (votes_a, votes_b, _) in enumerate(sheets)
        for row in make_tally_rows(place(i), {"Z.P.": votes_a, "ALFA": votes_b})
    ]
    projected_df = two_way_projection(spark, tables(turnout=turnout, tallies=tallies))
    assert [
        row[1:] for row in values(projected_df, "station", "votes_a", "votes_b")
    ] == expected


def test_projection_reports_and_skips_department_with_missing_finalist(
    spark, awkward, out
):
    two_way_projection(spark, awkward, out)
    assert stored(out / "projection/problems", "dept", "finalist", "reason") == [
        ("4", "NADIE", "missing")
    ]
    for table_name in ("tallies", "turnout"):
        assert set(stored(out / "projection" / table_name, "dept")) == {("8",)}


def test_every_row_is_either_accepted_or_quarantined(spark, awkward, out):
    validated_totals(spark, awkward, out)
    for table_name in ("turnout", "tallies"):
        copy_counts = [
            stored(out / "audit" / status / table_name, "copies")
            for status in ("accepted", "quarantine")
        ]
        assert all(copy_counts)
        assert sum(count for rows in copy_counts for (count,) in rows) == len(
            read_table_rows(awkward, table_name)
        )
        assert all(
            reason
            for (reason,) in stored(out / "audit/quarantine" / table_name, "reason")
        )


@pytest.fixture
def mostly_sound(tables) -> str:
    """Create 2,000 two-party stations, of which 2% have mismatched totals and another 2% are duplicated."""
    counts = {
        "registered": 9,
        "reported_valid": 3,
        "blank_votes": 1,
        "null_votes": 1,
        "cast_votes": 5,
    }
    tally_sheets = [
        (place(i) | counts, {"A": 1, "B": 2 if i % 50 else 7}) for i in range(2_000)
    ]
    tally_sheets += tally_sheets[1::50]
    tallies = [
        row
        for station, votes in tally_sheets
        for row in make_tally_rows(station, votes)
    ]
    return tables(turnout=[station for station, _ in tally_sheets], tallies=tallies)


def test_valid_stations_bypass_shuffle_joins(
    spark, mostly_sound, configure, monkeypatch
):
    input_row_counts = []
    original_join_to = SaltedTable.join_to

    def spy_join_to(table, df, how="inner"):
        input_row_counts.append(df.count())
        return original_join_to(table, df, how)

    monkeypatch.setattr(SaltedTable, "join_to", spy_join_to)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_reference_sql(spark, validated_totals, mostly_sound)
    assert 0 < sum(input_row_counts) < 400


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_deduplication_only_processes_stations_with_duplicates(
    spark, mostly_sound, configure, monkeypatch, broadcast_bytes
):
    input_row_counts = []

    def spy_collapse_copies(df):
        input_row_counts.append(df.count())
        return collapse_copies(df)

    monkeypatch.setattr(
        "ballotgrid.plans.analysis.audit.collapse_copies", spy_collapse_copies
    )
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    assert_matches_reference_sql(spark, validated_totals, mostly_sound)
    assert 240 <= sum(input_row_counts) < 300


def test_saturated_bloom_filter_does_not_change_output(
    spark, mostly_sound, out, configure, monkeypatch
):
    validated_totals(spark, mostly_sound, out / "exact")
    monkeypatch.setattr("ballotgrid.operators.salting._MAX_WORDS", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    validated_totals(spark, mostly_sound, out / "screened")
    for table_path in (
        "accepted/turnout",
        "accepted/tallies",
        "quarantine/turnout",
        "quarantine/tallies",
    ):
        assert (
            stored(out / "screened/audit" / table_path, "*")
            == stored(out / "exact/audit" / table_path, "*")
            != []
        )


@pytest.mark.parametrize("parties", [STRIP_SLOTS, 64, 101])
@pytest.mark.parametrize("job", [site_party_votes, station_audit, export_contest_csv])
def test_all_votes_are_counted_for_any_number_of_parties(spark, tables, job, parties):
    votes = {f"P{i}": i % 5 or None for i in range(parties)}
    tallies = (
        make_tally_rows(place(1), votes)
        + make_tally_rows(place(2, "10.2"), votes)[::3] * 2
    )
    assert_matches_reference_sql(
        spark,
        job,
        tables(turnout=[place(1), place(2, "10.2"), place(3)], tallies=tallies),
    )


@pytest.mark.parametrize(
    "job", [top_parties_legend, read_tally_files, validated_totals, history_long]
)
def test_results_match_reference_with_broadcast_disabled(
    spark, awkward, configure, monkeypatch, job
):
    monkeypatch.setattr("ballotgrid.operators.salting.ROWS_PER_SALT", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_reference_sql(spark, job, awkward)
