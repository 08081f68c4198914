"""Tests for tie-breaking, null handling and precedence in the final and live count jobs, with hand-computed results."""

import pytest

from ballotgrid.operators.ballots import MAX_SLOTS
from ballotgrid.plans.analysis import audit, comparisons
from ballotgrid.plans.live import snapshots
from ballotgrid.plans.results import governor, runoff, sites
from ballotgrid.streaming.monitors import stream_station_revisions
from ballotgrid.streaming.results import stream_scope_results
from tests.builders import (
    NOON,
    make_count_tables,
    make_live_row,
    place,
    make_six_station_election,
    make_tally_rows,
)
from tests.support import count_shuffled_rows, values

MAYOR = {"contest": "alcalde"}
COUNCIL = {"contest": "concejales"}
RUNOFF = {"round_no": 2}
LABELS = [
    {
        "dept": "8",
        "party": "Z.P.",
        "party_label": "Zeta",
        "candidate": "Zoe",
        "color": "#111111",
        "photo": "z.png",
    },
    {"dept": "8", "party": "ALFA", "party_label": "Alfa"},
    {
        "dept": "2",
        "party": "BETA - X",
        "party_label": "Beta de otro lugar",
        "color": "#222222",
    },
]


def test_department_legend_counts_only_mapped_sites_and_lists_others_last(
    spark, tables
):
    legend_df = governor.department_legend(
        spark,
        tables(party_labels=LABELS, **make_six_station_election((1, "gobernador"))),
    )
    assert values(legend_df.drop("dept")) == [
        (1, "Z.P.", 61, 61 / 137, "Zeta", "Zoe", "#111111", "z.png"),
        (2, "ALFA", 51, 51 / 137, "Alfa", "Otros", "#b8b8b8", None),
        (3, "BETA - X", 20, 20 / 137, "BETA - X", "", "#b8b8b8", None),
        (4, "otros", 5, 5 / 137, "Otros partidos", "Otros", "#b8b8b8", None),
    ]


@pytest.fixture
def pooled(tables) -> str:
    """Build input tables for four sites where the top two parties overall are B, then A."""
    site_votes = [(1, 50, 0, 0), (3, 3, 2, 1), (2, 0, 2, 1), (0, 0, 0, None)]
    return tables(
        **make_count_tables(
            *(
                (place(i, f"1.{i}"), dict(zip("ABCD", votes)))
                for i, votes in enumerate(site_votes)
            )
        )
    )


def test_others_bucket_can_win_site_but_loses_ties(spark, pooled):
    winners = values(
        governor.compacted_winners(spark, pooled, top={"8": 2}).drop("dept")
    )
    assert winners == [
        ("1.0", "B", 50, 0),
        ("1.1", "B", 3, 3),
        ("1.2", "otros", 3, 3),
        ("1.3", None, None, 0),
    ]


def test_site_legend_breaks_ties_by_department_rank_and_lists_others_last(
    spark, pooled
):
    legend = values(
        governor.top_parties_legend(spark, pooled, top={"8": 2}),
        "site",
        "place",
        "party",
        "share",
    )
    assert [party for _, _, party, _ in legend[3:9]] == [
        "B",
        "A",
        "otros",
        "A",
        "B",
        "otros",
    ]
    assert [share for *_, share in legend[6:]] == [0.4, 0, 0.6, 0, 0, 0]


def test_finalist_check_requires_exact_name_match_but_not_votes(spark, tables):
    tallies = make_tally_rows(place(1), {"Z.P.": None, "Alfa": 9}) * 2
    assert values(
        runoff.finalist_check(spark, tables(tallies=tallies)).drop(
            "dept", "finalist_ord"
        )
    ) == [
        (1, "ALFA", "missing", None, None),
        (1, "Z.P.", "ok", 0, 1),
        (2, "ALFA", "no_parties", None, None),
        (2, "Z.P.", "no_parties", None, None),
    ]


def test_projected_runoff_allocates_all_valid_votes(spark, tables):
    # ALFA's votes per station: 10, 20, 29 (rounded from 29.3), 12 (12.5 rounded half to even), 0 and 15.
    projected_df = runoff.projected_runoff(
        spark, tables(**make_six_station_election((1, "gobernador")))
    )
    assert values(projected_df) == [
        ("8", "Río Ocho", "ALFA", 0.5658, 152, 12, 26, 190, 250, 0.8)
    ]


def test_site_turnout_uses_first_non_null_attributes_and_sums_all_tallies(
    spark, tables
):
    turnout = [
        place(
            1, municipality="80102", site_name="Later", cast_votes=100, blank_votes=3
        ),
        place(2, municipality="80101", site_name=None, cast_votes=60, reported_valid=7),
        place(3, "10.2"),
    ]
    result_df = sites.site_turnout(
        spark, tables(turnout=turnout, tallies=make_tally_rows(place(9), {"A": 200}))
    )
    columns = (
        "site",
        "municipality",
        "site_name",
        "stations",
        "reported_valid",
        "valid_rate",
        "blank_rate",
    )
    assert values(result_df, *columns) == [
        ("10.1", "80101", "Later", 2, 7, 1.25, 0.0188),
        ("10.2", "80101", "Escuela 10.2", 1, 0, 0, 0),
    ]


def test_site_winner_is_leftmost_party_on_tie_and_null_without_votes(spark, tables):
    winners_df = sites.site_winners(
        spark, tables(**make_six_station_election((1, "gobernador")))
    )
    assert values(winners_df, "site", "winner", "winner_share", "is_tie")[1:4] == [
        ("10.10", "BETA - X", 0.625, False),
        ("11.1", "Z.P.", 0.4, True),
        ("11.2", None, None, False),
    ]


def test_share_of_zero_total_is_null_only_in_first_round(spark, tables):
    tallies = make_tally_rows(place(1), {"A": 0, "B": None}) + make_tally_rows(
        place(1, **RUNOFF), {"A": 0}
    )
    votes = values(
        sites.site_party_votes(spark, tables(tallies=tallies)),
        "round_no",
        "party",
        "on_ballot",
        "share",
    )
    assert votes == [(1, "A", True, None), (1, "B", False, None), (2, "A", True, 0)]


def test_ballot_exceeding_max_slots_counts_all_parties(spark, tables):
    votes = {f"P{i:03}": i % 7 for i in range(MAX_SLOTS + 44)}
    result_df = sites.site_party_votes(
        spark, tables(**make_count_tables((place(1), votes), (place(2), votes)))
    )
    assert values(result_df, "party", "votes") == [
        (party, 2 * count) for party, count in votes.items()
    ]


def test_level_totals_aggregate_by_normalized_party_at_every_level(spark, tables):
    count_tables = make_count_tables(
        (place(1), {"unión ": 3, "B": 1}),
        (place(2, municipality="80202"), {"UNION": 4}),
        (place(3, "2.1", "20101"), {"B": None}),
    )
    totals = values(
        sites.level_totals(spark, tables(**count_tables)),
        "party",
        "area_code",
        "votes",
        "share",
    )
    assert totals[7:] == [
        ("UNION", code, 7, 0.875) for code in ("0", "8", "801", "80101")
    ]
    assert totals[:2] == [("B", "0", 1, 0.125), ("B", "2", 0, None)]


def test_outlier_detection_requires_ten_stations_with_registered_voters(spark, tables):
    cast_votes = [48, 49, 49, 50, 50, 51, 51, 52, 53, 90]
    turnout = [
        place(i, cast_votes=votes, registered=100) for i, votes in enumerate(cast_votes)
    ]
    turnout += [
        place(i, municipality="80102", cast_votes=n, registered=i and 100)
        for i, n in enumerate(cast_votes)
    ]
    (outlier,) = values(
        audit.station_outliers(spark, tables(turnout=turnout)).drop(
            "round_no", "contest", "dept"
        )
    )
    assert outlier == pytest.approx(
        ("80101", 9, 0.9, 0.505, 0.015, 0.6745 * 0.395 / 0.015)
    )


def test_station_audit_reports_each_violation_once_and_skips_null_comparisons(
    spark, tables
):
    valid = dict(
        registered=9,
        reported_valid=5,
        real_valid=5,
        blank_votes=1,
        null_votes=1,
        cast_votes=7,
        real_cast=7,
    )
    count_tables = make_count_tables(
        (place(1, **valid), {"A": 5, "B": None}),
        (place(2, **valid | {"cast_votes": None}), {"A": 5}),
        (place(3, **valid | {"cast_votes": 10}), {"A": 6, "B": -1}),
        *[(place(4, **valid), {"A": 5})] * 2,
        (place(5, **valid), {}),
    )
    count_tables["tallies"] += make_tally_rows(place(6), {"A": 1})
    assert values(
        audit.station_audit(spark, tables(**count_tables)), "station", "rule"
    ) == [
        (2, "missing_count"),
        *(
            (3, rule)
            for rule in (
                "cast_sum",
                "negative_count",
                "over_registered",
                "real_differs",
            )
        ),
        *((4, rule) for rule in ("party_sum", "repeated_party", "repeated_turnout")),
        (5, "no_tallies"),
        (6, "no_turnout"),
    ]


def test_geocode_coverage_assigns_first_matching_status(spark, tables):
    count_tables = make_six_station_election((1, "gobernador"))
    count_tables["turnout"] += [
        place(7, "12.1", site_name=None),
        place(8, "12.2", site_name=None),
    ]
    count_tables["tallies"] += make_tally_rows(
        place(8, "12.2"), {"ALFA": 2}
    ) + make_tally_rows(place(9, "12.3"), {"ALFA": 0})
    assert values(
        audit.geocode_coverage(spark, tables(**count_tables)),
        "status",
        "sites",
        "valid_votes",
        "registered",
    ) == [
        ("mapped", 3, 137, 200),
        ("no_name", 1, 2, 0),
        ("no_point", 1, 15, 40),
        ("no_tallies", 1, 0, 0),
        ("no_turnout", 1, 0, 0),
        ("no_votes", 1, 0, 10),
    ]


def test_geography_conflicts_flag_multiple_departments_or_points_but_not_name_variants(
    spark, tables
):
    turnout = [
        place(1, "1.1", site_name="Niño"),
        place(2, "1.1", site_name=" NINO"),
        place(3, "1.3"),
    ]
    turnout += [place(4, "1.2"), place(5, "1.2", "20101")]
    points = [
        {"point_id": i, "locality": 1, "site_no": 3, "x": x, "y": 0.0}
        for i, x in enumerate((1.0, 1.0, 2.0))
    ]
    conflicts_df = audit.geography_conflicts(
        spark, tables(turnout=turnout, site_points=points)
    )
    assert values(conflicts_df) == [("1.2", 2, 2, 1, 0, "8"), ("1.3", 1, 1, 1, 2, "8")]


def test_canonical_spelling_has_most_votes_with_lexicographic_tiebreak(spark, tables):
    tallies = make_tally_rows(place(1), {"unión": 5, "Unión": 5, " UNION": None})
    spellings_df = audit.party_spellings(spark, tables(tallies=tallies)).drop(
        "party", "departments"
    )
    assert values(spellings_df) == [
        ("UNION", "union", votes, 3, 10, "Unión") for votes in (0, 5, 5)
    ]


def test_scope_margins_ignore_negative_votes_and_count_tied_sites_as_won(spark, tables):
    count_tables = make_count_tables(
        (place(1, "1.1", **MAYOR), {"B": 4, "A": 4, "C": -3}),
        (place(2, "1.2", **MAYOR), {"B": 0, "A": 2}),
        (place(3, "1.3", **MAYOR), {"B": 0, "A": 0}),
        (place(4, "2.1", "80102", **MAYOR), {"B": 1, "A": 0}),
    )
    margins_df = comparisons.scope_margins(spark, tables(**count_tables)).drop(
        "round_no", "contest", "dept"
    )
    assert values(margins_df) == [
        ("80101", "A", "B", 2, 0.2, 3, 2),
        ("80102", "B", None, 1, 1, 1, 1),
    ]


def test_split_ticket_requires_votes_in_both_contests(spark, tables):
    count_tables = make_count_tables(
        (place(1, **MAYOR), {"B": 5, "A": 5}),
        (place(1, **COUNCIL), {"A": 4, "C": 3}),
        (place(2, "10.2", **MAYOR), {"A": 90}),
        (place(2, "10.2", **COUNCIL), {"A": 0}),
    )
    assert values(comparisons.split_ticket(spark, tables(**count_tables))) == [
        ("8", "80101", 1, "B", "A", 1, 9)
    ]


@pytest.fixture
def two_rounds(tables) -> str:
    """Build two rounds where site 1.1 flips. In round one, 1.2 is tied and 1.3 has no votes for either finalist."""
    site_votes = {
        (1, 1): (6, 2),
        (1, 2): (1, 1),
        (1, 3): (0, 0),
        (2, 1): (1, 3),
        (2, 2): (1, 3),
        (2, 3): (2, 0),
    }
    stations = [
        (
            place(
                site, f"1.{site}", round_no=round_no, cast_votes=a + b, registered=10
            ),
            {"Z.P.": a, "ALFA": b},
        )
        for (round_no, site), (a, b) in site_votes.items()
    ]
    return tables(**make_count_tables(*stations))


def test_runoff_swing_does_not_count_tied_sites_as_flipped(spark, two_rounds):
    (swing,) = values(comparisons.runoff_swing(spark, two_rounds))
    assert swing == pytest.approx(("8", "80101", 2, 0.7, 0.25, -0.45, 0.5, 0.4, 1))


def test_projection_falls_back_to_department_share_for_site_without_finalist_votes(
    spark, two_rounds
):
    (error,) = values(comparisons.projection_error(spark, two_rounds))
    assert error == pytest.approx(
        ("8", 3, (4 * 0.75 + 4 * 0.5 + 2 * 0.7) / 10, 0.4, (2 + 1 + 0.6) / 10, 1)
    )


@pytest.fixture
def night(tables) -> str:
    """Build live counts where the first snapshot issued arrives last.

    The second snapshot has a correction that removes station 2 and adds duplicate rows for station 3.
    """
    live_rows = [
        make_live_row(place(1), 1, 9, {"A": 5, "B": 1}),
        make_live_row(place(2), 1, 9, None),
        make_live_row(place(1), 2, 2, {"A": 5, "B": 1}),
        make_live_row(place(2), 2, 2, {"A": 40}),
        make_live_row(place(1), 2, 3, {"B": 3, "A": 5, None: 2}),
        *[make_live_row(place(3), 2, 3, {"B": 1})] * 2,
    ]
    return tables(
        live_counts=live_rows,
        tallies=make_tally_rows(place(1), {"A": 5, "C": 2})
        + make_tally_rows(place(2), {"A": 1}),
    )


def test_corrected_snapshot_fully_replaces_original(spark, night):
    assert values(
        snapshots.latest_snapshot(spark, night), "station", "valid_votes"
    ) == [(1, 10), (3, 1), (3, 1)]


def test_snapshot_changes_are_ordered_by_issue_time(spark, night):
    changes = [row[5:] for row in values(snapshots.snapshot_changes(spark, night))]
    assert changes == [
        (2, 2, 0, 0, 6, True),
        (2, 0, 0, 1, 40, False),
        (2, 1, 1, 1, -34, False),
    ]


def test_count_progress_uses_last_received_version_of_each_snapshot(spark, night):
    progress = [row[3:] for row in values(snapshots.count_progress(spark, night))]
    assert progress == [(2, 6, "A", 0.8333, 6, False), (2, 12, "B", 0.4167, 6, True)]


def test_live_versus_final_compares_only_stations_in_both_counts(spark, night):
    diff_df = snapshots.live_versus_final(spark, night).drop(
        "round_no", "contest", "dept"
    )
    assert values(diff_df) == [(1, "B", 3, 0, -3), (1, "C", 0, 2, 2)]


def test_live_versus_final_handles_duplicates_and_nulls_on_both_sides(spark, tables):
    null_key_stations = [place(None), place(5, contest=None)]
    live_rows = [
        *[make_live_row(place(1), 1, 1, {"A": 2, "B": None, "C": 1})] * 2,
        make_live_row(place(2), 1, 1, None),
        make_live_row(place(3), 1, 1, {"A": 7}),
        make_live_row(place(4), 1, 1, {}),
        *(make_live_row(station, 1, 1, {"A": 1}) for station in null_key_stations),
    ]
    tallies = [
        *make_tally_rows(place(1), {"A": 1, "B": 1, "C": None}) * 4,
        *make_tally_rows(place(2), {"A": 3}),
        *make_tally_rows(place(3), {None: None}),
        *make_tally_rows(place(4), {"A": 0, None: 6}),
        *(
            row
            for station in null_key_stations
            for row in make_tally_rows(station, {"A": 9})
        ),
    ]
    diff_df = snapshots.live_versus_final(
        spark, tables(live_counts=live_rows, tallies=tallies)
    )
    actual = values(diff_df, "station", "party", "live_votes", "final_votes")
    assert actual == [(1, "B", 0, 4), (1, "C", 2, 0), (2, "A", 0, 3), (3, "A", 7, 0)]
    assert values(snapshots.live_versus_final(spark, tables(tallies=tallies))) == []


def test_live_versus_final_shuffles_only_live_race_tallies_once(
    spark, tables, configure
):
    # Set the threshold high enough to broadcast the races, but not the stations.
    configure("spark.sql.autoBroadcastJoinThreshold", 4_000)
    live_rows = [make_live_row(place(i), 1, 1, {"P0": 1}) for i in range(2_000)]
    votes = {f"P{i}": 1 for i in range(100)}
    stations = [place(i, **race) for i in range(1_999, 2_199) for race in ({}, MAYOR)]
    tallies = [row for station in stations for row in make_tally_rows(station, votes)]
    diff_df = snapshots.live_versus_final(
        spark, tables(live_counts=live_rows, tallies=tallies)
    )
    assert count_shuffled_rows(diff_df) < len(tallies)
    assert diff_df.count() == 99


def test_stream_scope_results_break_ties_by_list_order(spark, night):
    scopes_df = stream_scope_results(spark, night)
    assert values(
        scopes_df, "scope", "stations", "valid_votes", "winner", "winner_share"
    ) == [("8", 2, 12, "B", 0.4167)]


def test_station_revisions_keep_removed_stations_and_ignore_duplicates(spark, night):
    first, second = (NOON.replace(hour=hour) for hour in (13, 14))
    revisions_df = stream_station_revisions(spark, night).drop(
        "round_no", "contest", "dept"
    )
    assert values(revisions_df) == [
        (1, 2, first, 6, second, 10, 6, 10),
        (2, 2, first, 0, second, 40, 0, 40),
    ]
