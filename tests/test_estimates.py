"""Tests that validate approximate aggregates, sampling and medians against exact results."""

import bisect
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from ballotgrid.operators.order_statistics import (
    exact_median,
    find_large_groups,
    sample_per_group,
)
from ballotgrid.plans.analysis.estimates import (
    quick_count,
    reporting_sites_approx,
    turnout_quantiles_approx,
)
from tests.support import assert_same_rows, stored, read_table_rows, values


def test_turnout_quantiles_rank_error_is_within_one_percent(spark, election):
    rates = defaultdict(list)
    for row in read_table_rows(election, "turnout"):
        if (row["registered"] or 0) > 0 and row["cast_votes"] is not None:
            bisect.insort(
                rates[row["round_no"], row["contest"], row["dept"]],
                row["cast_votes"] / row["registered"],
            )
    quantiles = values(turnout_quantiles_approx(spark, election))
    assert [row[:4] for row in quantiles] == [
        (*race, pct) for race in sorted(rates) for pct in (5, 25, 50, 75, 95)
    ]
    for *race, pct, row_count, rate in quantiles:
        sorted_rates = rates[tuple(race)]
        min_rank = sorted_rates.index(rate) + 1
        max_rank = bisect.bisect(sorted_rates, rate)
        tolerance = 0.01 * len(sorted_rates) + 1
        assert (
            row_count == len(sorted_rates)
            and min_rank - tolerance <= row_count * pct / 100 <= max_rank + tolerance
        )


def test_reporting_sites_approx_is_within_five_percent(spark, election):
    rows = read_table_rows(election, "live_counts")
    for row in rows:
        row["hour"] = (
            row["round_no"],
            row["contest"],
            row["received_at"].replace(minute=0, second=0, microsecond=0),
        )
    hourly_counts = values(reporting_sites_approx(spark, election))
    assert [hour[:3] for hour in hourly_counts] == sorted({row["hour"] for row in rows})
    for *hour, row_count, sites, stations in hourly_counts:
        cumulative_rows = [
            row for row in rows if tuple(hour[:2]) < row["hour"] <= tuple(hour)
        ]
        assert row_count == len(cumulative_rows)
        assert sites == pytest.approx(
            len({(r["dept"], r["locality"], r["site_no"]) for r in cumulative_rows}),
            rel=0.05,
            abs=2,
        )
        assert stations == pytest.approx(
            len({(r["dept"], r["station"]) for r in cumulative_rows}), rel=0.05, abs=2
        )


@pytest.mark.parametrize("size", [20, 1000])
def test_quick_count_matches_exact_count_of_stored_sample(spark, election, out, size):
    estimate_df = quick_count(spark, election, out, sample_size=size)
    sampled = set(stored(out / "quick_count/stations", "round_no", "dept", "station"))
    stations = defaultdict(set)
    votes = defaultdict(Counter)
    for row in read_table_rows(election, "tallies"):
        if row["contest"] == "gobernador":
            race = row["round_no"], row["dept"]
            stations[race].add((*race, row["station"]))
            votes[race][row["party"]] += (row["votes"] or 0) * (
                (*race, row["station"]) in sampled
            )
    assert all(
        len(race_stations & sampled) == min(size, len(race_stations))
        for race_stations in stations.values()
    )
    expected = [
        {
            "round_no": race[0],
            "dept": race[1],
            "party": party,
            "share": count / sums.total() if sums.total() else 0.0,
        }
        | {
            "stations": len(stations[race]),
            "sampled_stations": len(stations[race] & sampled),
        }
        for race, sums in votes.items()
        for party, count in sums.items()
    ]
    assert_same_rows(estimate_df, expected)


def test_sample_per_group_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(60_000).selectExpr("id % 2 AS race", "id AS station")
    sampled = values(sample_per_group(df, ["race"], "station", 1000))
    assert sampled == values(
        sample_per_group(df.orderBy(desc("station")), ["race"], "station", 1000)
    )
    decile_counts = Counter(station // 6000 for _, station in sampled)
    assert len(set(sampled)) == 2000 and all(
        150 < decile_counts[decile] < 250 for decile in range(10)
    )


def test_median_is_exact_for_small_and_large_groups(spark):
    size_expr = "CASE WHEN id < 4 THEN 'tiny' WHEN id < 120004 THEN 'even' ELSE 'odd' END AS size"
    df = spark.range(250_005).selectExpr(
        size_expr, "round(exp(3 * sin(id)), 5) AS rate"
    )
    large_groups_df = find_large_groups(df, ["size"])
    assert values(large_groups_df) == [("even",), ("odd",)]
    groups = df.toPandas().groupby("size")["rate"]
    expected = [
        (size, len(rates), pytest.approx(statistics.median(rates), rel=1e-14))
        for size, rates in groups
    ]
    assert values(exact_median(df, ["size"], "rate", large_groups_df)) == expected
