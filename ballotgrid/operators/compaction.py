"""Compact results to each department's top parties plus a single "others" bucket.

All sites in a department show the same parties, so its map needs only one legend.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from ballotgrid.functions.columns import map_lookup, record
from ballotgrid.model import OTHERS_PARTY, RACE_KEY
from ballotgrid.operators.votes import get_party_votes

# Number of parties shown per department: overrides by department code, and the default.
TOP_PARTIES = {"2": 8, "4": 5}
DEFAULT_TOP_PARTIES = 3


def top_parties(
    departments_df: DataFrame, top_n_by_dept: Mapping[str, int] = TOP_PARTIES
) -> DataFrame:
    """Add `top_parties`, the leading party names in rank order, to the department standings."""
    top_n = map_lookup("dept", top_n_by_dept, DEFAULT_TOP_PARTIES)
    return departments_df.withColumn("top_parties", F.slice("ranking.party", 1, top_n))


def with_slots(standings_df: DataFrame) -> DataFrame:
    """Add `slots`, an array with the `party` and `votes` of each of the `top_parties`, then the "others" bucket."""
    top_slots = transform(
        "top_parties",
        lambda party: record({"party": party, "votes": get_party_votes(party)}),
    )
    remaining_votes = aggregate(
        "slots", col("valid_votes"), lambda acc, slot: acc - slot["votes"]
    )
    others_slot = record({"party": lit(OTHERS_PARTY), "votes": remaining_votes})
    return standings_df.withColumn("slots", top_slots).withColumn(
        "slots", concat("slots", array(others_slot))
    )


def compact_parties(sites_df: DataFrame, departments_df: DataFrame) -> DataFrame:
    """Add `slots` to the site standings, using the `top_parties` of each site's department."""
    return with_slots(
        sites_df.join(departments_df.select(*RACE_KEY, "top_parties"), RACE_KEY)
    )


def display_order(pool_last: bool = True) -> Column:
    """Sort `slots` by votes descending, breaking ties by position. `pool_last` pins "others" to the end."""

    def with_sort_key(slot: Column, position: Column) -> Column:
        is_pinned_last = (position == size("slots") - 1) & lit(pool_last)
        return record(
            {
                "held_back": is_pinned_last,
                "deficit": -slot["votes"],
                "position": position,
                "slot": slot,
            }
        )

    return sort_array(transform("slots", with_sort_key))["slot"]


def with_compacted_winner(df: DataFrame) -> DataFrame:
    """Add the party and votes of the leading slot, which may be "others". Both are null if no slot has votes."""
    leader = when(col("leader.votes") > 0, col("leader"))
    return (
        df.withColumn("leader", display_order(pool_last=False)[0])
        .withColumns(
            {"compacted_winner": leader["party"], "winner_votes": leader["votes"]}
        )
        .drop("leader")
    )


def explode_slots(df: DataFrame, slots: Column, position_col: str) -> DataFrame:
    """Explode `slots` into one row of `party` and `votes` per slot, with its one-based index in `position_col`."""
    exploded_df = df.select("*", posexplode(slots).alias("position", "item"))
    return exploded_df.selectExpr(
        "*", f"position + 1 AS {position_col}", "item.party", "item.votes"
    ).drop("position", "item")


def slots_to_map() -> Column:
    """Convert `slots` to a map of party to votes. A party with the same name as "others" is merged into it."""
    parties = array_distinct("slots.party")

    def sum_votes(party: Column) -> Column:
        matching_slots = F.filter("slots", lambda slot: slot["party"] == party)
        return aggregate(
            matching_slots, lit(0).cast("bigint"), lambda acc, slot: acc + slot["votes"]
        )

    return map_from_arrays(parties, transform(parties, sum_votes))
