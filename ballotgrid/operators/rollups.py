"""Province and municipality rollups, computed from published site entries.

Published documents hold rounded shares instead of votes. A party's *weight* in an area is the sum
of valid votes times share over the area's entries. Entries are pre-aggregated by municipality, and
only that much smaller result is aggregated again by province.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    transform,
    when,
)

from ballotgrid.functions.columns import record
from ballotgrid.functions.keys import explode_area_levels
from ballotgrid.functions.numbers import (
    BASIS_POINTS,
    totals,
    vote_weight,
    votes_from_weight,
)
from ballotgrid.functions.text import normalize_name

ROLLUP_LEVELS = ("province", "municipality")
AREA_KEY = ["contest", "area_level", "area_code"]

_SUM_COLUMNS = [
    "entries",
    "valid_votes",
    "blank_votes",
    "null_votes",
    "cast_votes",
    "electorate",
]


def explode_by_level(df: DataFrame, levels: Sequence[str] = ROLLUP_LEVELS) -> DataFrame:
    """Explode each row into one row per level, taking `area_code` from the column named after that level."""
    return df.select("*", explode_area_levels(**{level: level for level in levels}))


def rollup_turnout(entries: DataFrame) -> DataFrame:
    """Return the number of `entries`, the ballot counts and `valid_per_registered` for each contest and area."""
    municipality_totals = (
        _filter_countable_entries(entries)
        .groupBy("contest", *ROLLUP_LEVELS)
        .agg(*totals(*_SUM_COLUMNS))
    )
    return _with_registered(
        explode_by_level(municipality_totals)
        .groupBy(*AREA_KEY)
        .agg(*totals(*_SUM_COLUMNS))
    )


def rollup_results(entries: DataFrame) -> DataFrame:
    """Return the `rollup_turnout` columns plus `detail`, an array of `party`, `share` and `votes`.

    `detail` has one item per normalised party name, in descending order of weight. Counts and weights are
    summed in one pass: to avoid double counting, an entry's counts are taken only from its first exploded row.
    """
    is_first = expr("coalesce(position, 0) = 0")
    municipality_totals = (
        _filter_countable_entries(entries)
        .select("*", posexplode_outer("shares").alias("position", "item"))
        .groupBy("contest", *ROLLUP_LEVELS, "item.party")
        .agg(
            _sum_vote_weights(col("item.share")),
            *(F.sum(when(is_first, col(name))).alias(name) for name in _SUM_COLUMNS)
        )
    )
    sortable_item = expr(
        "if(weight > 0 AND party <> '', struct(-weight, party, weight), NULL)"
    )
    area_totals = (
        explode_by_level(
            municipality_totals.withColumn("party", normalize_name("party"))
        )
        .repartition(*AREA_KEY)
        .groupBy(*AREA_KEY, "party")
        .agg(*totals("weight", *_SUM_COLUMNS))
        .groupBy(*AREA_KEY)
        .agg(
            *totals(*_SUM_COLUMNS),
            sort_array(collect_list(sortable_item)).alias("detail")
        )
    )

    def build_detail_item(item: Column) -> Column:
        share = item["weight"] / (col("valid_votes") * float(BASIS_POINTS))
        return record(
            {
                "party": item["party"],
                "share": share,
                "votes": votes_from_weight(item["weight"]),
            }
        )

    return _with_registered(
        area_totals.withColumn("detail", transform("detail", build_detail_item))
    )


def compute_area_winners(
    entries: DataFrame, levels: Sequence[str] = ROLLUP_LEVELS
) -> DataFrame:
    """Return the `area_winner` for each contest and area with votes.

    Weights are summed by exact party name. The highest weight wins, and ties are broken by name.
    """
    municipality_weights = (
        entries.where(col("municipality").isNotNull())
        .select("*", inline("shares"))
        .groupBy("contest", *levels, "party")
        .agg(_sum_vote_weights(col("share")))
    )
    return (
        explode_by_level(municipality_weights.where("weight > 0"), levels)
        .repartition(*AREA_KEY)
        .groupBy(*AREA_KEY, "party")
        .agg(*totals("weight"))
        .groupBy(*AREA_KEY)
        .agg(expr("min(struct(-weight, party)).party AS area_winner"))
    )


def with_area_winner(
    entries: DataFrame, winners: DataFrame, fallback: Column
) -> DataFrame:
    """Add `area_winner` and `winner_source` to entries produced by `explode_by_level`.

    `winner_source` is `area`, or `department` when `fallback` is used.
    """
    winner_source = when(col("area_winner").isNotNull(), "area").when(
        col("fallback").isNotNull(), "department"
    )
    return (
        entries.withColumn("fallback", fallback)
        .join(winners, AREA_KEY, "left")
        .withColumns(
            {
                "area_winner": coalesce("area_winner", "fallback"),
                "winner_source": winner_source,
            }
        )
        .drop("fallback")
    )


def _filter_countable_entries(entries: DataFrame) -> DataFrame:
    return entries.where(
        "municipality IS NOT NULL AND electorate IS NOT NULL"
    ).withColumn("entries", lit(1))


def _sum_vote_weights(share: Column) -> Column:
    return F.sum(when(share > 0, vote_weight("valid_votes", share))).alias("weight")


def _with_registered(area_totals: DataFrame) -> DataFrame:
    derived_cols = {
        "registered": expr("cast(round(electorate) AS bigint)"),
        "valid_per_registered": expr("try_divide(valid_votes, double(electorate))"),
    }
    return area_totals.withColumns(derived_cols).drop("electorate")
