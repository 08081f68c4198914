"""Aggregate, validate and apportion votes for the two finalists of a governor runoff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)

from ballotgrid.functions.columns import ColumnOrName, to_column, record
from ballotgrid.functions.numbers import scale_half_even, total, totals
from ballotgrid.model import FIRST_ROUND, RUNOFF
from ballotgrid.workspace import materialize_lookup


def get_configured_finalists(areas_df: DataFrame) -> DataFrame:
    """Return `dept`, `finalist_a` and `finalist_b` for each department that holds a runoff."""
    departments_df = areas_df.where(col("area_level") == "department")
    return departments_df.selectExpr(
        "area_code AS dept", "finalist_a", "finalist_b"
    ).dropna()


def two_way_share(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the first finalist's share of the finalists' combined votes, or null if they have none."""
    return try_divide(a, to_column(a) + to_column(b))


def _sum_finalist_votes(finalist_col: str, round_no: int | None = None) -> Column:
    condition = col("party") == col(finalist_col)
    if round_no is not None:
        condition &= col("round_no") == round_no
    return total(when(condition, col("votes")))


def _filter_finalist_rows(votes_df: DataFrame, finalists_df: DataFrame) -> DataFrame:
    return votes_df.join(finalists_df, "dept").where(
        "party IN (finalist_a, finalist_b)"
    )


def aggregate_finalist_votes(
    votes_df: DataFrame, finalists_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum the finalists' votes as `a` and `b` per department and group, omitting groups where neither has a row."""
    agg_exprs = [
        _sum_finalist_votes("finalist_a").alias("a"),
        _sum_finalist_votes("finalist_b").alias("b"),
    ]
    return (
        _filter_finalist_rows(votes_df, finalists_df)
        .groupBy(*group_cols, "dept")
        .agg(*agg_exprs)
    )


def aggregate_finalist_votes_by_round(
    tallies_df: DataFrame, finalists_df: DataFrame
) -> DataFrame:
    """Sum the finalists' votes in each round per department and site, as `a_1`, `b_1`, `a_2` and `b_2`."""
    agg_exprs = [
        _sum_finalist_votes(f"finalist_{side}", round_no).alias(f"{side}_{round_no}")
        for round_no in (FIRST_ROUND, RUNOFF)
        for side in "ab"
    ]
    return (
        _filter_finalist_rows(tallies_df, finalists_df)
        .groupBy("locality", "site_no", "dept")
        .agg(*agg_exprs)
    )


def check_finalists(
    tallies_df: DataFrame, finalists_df: DataFrame, round_numbers: Sequence[int]
) -> DataFrame:
    """Check that each finalist appears in each round of a single contest's tallies, by exact name match.

    `status` is `ok`, `missing`, or `no_parties` if the race has no tallies at all.
    """
    expected_df = finalists_df.withColumn(
        "round_no", explode(lit(list(round_numbers)))
    ).select(
        "dept",
        "round_no",
        posexplode(array("finalist_a", "finalist_b")).alias("finalist_ord", "finalist"),
    )
    # Non-finalists collapse into one null-party row per race, which is only used to detect that the race exists.
    is_finalist = expr("party IN (finalist_a, finalist_b)")
    actual_df = (
        tallies_df.join(finalists_df, "dept")
        .groupBy("dept", "round_no", when(is_finalist, col("party")).alias("party"))
        .agg(
            *totals("votes"),
            count_distinct(when(is_finalist, col("station"))).alias("stations"),
        )
    )
    status_expr = "CASE WHEN count(votes) = 0 THEN 'no_parties' WHEN any(party = finalist) THEN 'ok' ELSE 'missing' END"
    metrics = [
        expr(f"max({name}) FILTER (WHERE party = finalist) AS {name}")
        for name in ("votes", "stations")
    ]
    joined_df = expected_df.join(actual_df, ["dept", "round_no"], "left")
    return joined_df.groupBy(*expected_df.columns).agg(
        expr(status_expr).alias("status"), *metrics
    )


def join_station_finalist_votes(
    turnout_df: DataFrame, tallies_df: DataFrame, finalists_df: DataFrame
) -> DataFrame:
    """Join each station's `reported_valid` to the finalists' votes `a` and `b`, filling missing votes with 0."""
    stations_df = (
        turnout_df.join(finalists_df, "dept", "left_semi")
        .groupBy("station", "dept")
        .agg(*totals("reported_valid"))
    )
    joined_df = stations_df.join(
        aggregate_finalist_votes(tallies_df, finalists_df, ["station"]),
        ["station", "dept"],
        "left",
    )
    return joined_df.fillna(0, ["a", "b"])


def apportion_votes(station_votes_df: DataFrame) -> DataFrame:
    """Split each station's valid votes into `votes_a` and `votes_b`, in proportion to `a` and `b`.

    If neither finalist has votes at a station, fall back to the department's ratio, then to an even
    split. `votes_b` is rounded and `votes_a` takes the remainder, which preserves the total.
    """

    def split_ratio(a: Column, b: Column) -> Column:
        return when(a + b != 0, record({"part": b, "whole": a + b}))

    dept_ratios_df = materialize_lookup(
        station_votes_df.groupBy("dept").agg(
            split_ratio(F.sum("a"), F.sum("b")).alias("dept_split")
        )
    )
    ratio = coalesce(
        split_ratio(col("a"), col("b")), "dept_split", split_ratio(lit(1), lit(1))
    )
    return (
        station_votes_df.join(dept_ratios_df, "dept")
        .withColumn("split", ratio)
        .withColumn(
            "votes_b", scale_half_even("reported_valid", "split.part", "split.whole")
        )
        .select(
            "dept",
            "station",
            "reported_valid",
            expr("reported_valid - votes_b AS votes_a"),
            "votes_b",
        )
    )
