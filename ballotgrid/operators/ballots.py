"""Index the parties of each race so that aggregations can pivot to one column per party.

Tallies have one row per station and party, and a site's stations are spread across partitions. Grouping
by site and party would still shuffle nearly every row. With one column per party, partial aggregation
emits one row per site per task, and no second shuffle is needed to collect the parties.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    map_from_entries,
    struct,
)

from ballotgrid.model import RACE_KEY

# Every row updates all aggregate columns of its group, so wide ballots are split into chunks of this many parties.
STRIP_SLOTS = 16
# Above this many parties per race, a site's pivoted row would be mostly null.
MAX_SLOTS = 256
# Limits on the number of (race, party) pairs collected to the driver and on their broadcast size in bytes.
_MAX_PAIRS = 20_000
_MAX_BYTES = 8 << 20


class Ballots(NamedTuple):
    """Lookup table of the `parties` in each race, and the maximum number of parties per race."""

    races: DataFrame
    width: int

    def with_slot(self, votes_df: DataFrame) -> DataFrame:
        """Add `slot` (the party's index in its race's `parties`), `strip` (chunk index) and `lane` (chunk offset)."""
        slots_df = self.races.selectExpr(
            *RACE_KEY, "posexplode(parties) AS (slot, party)"
        )
        lookup_df = slots_df.selectExpr(
            "*", f"slot div {STRIP_SLOTS} AS strip", f"slot % {STRIP_SLOTS} AS lane"
        )
        return votes_df.join(lookup_df, [*RACE_KEY, "party"])

    def pivot(
        self, df: DataFrame, group_cols: Sequence[str], **agg_funcs: str
    ) -> DataFrame:
        """Return one row per group, aggregating each `column="function"` argument into an array indexed by slot.

        Slots with no rows are null. Unlike `GroupedData.pivot`, this does not group by party first.
        """
        lanes = range(min(self.width, STRIP_SLOTS))

        def aggregate_by_lane(col_name: str) -> Column:
            agg_exprs = ", ".join(
                f"{agg_funcs[col_name]}({col_name}) FILTER (WHERE lane = {lane})"
                for lane in lanes
            )
            return expr(f"array({agg_exprs}) AS {col_name}")

        def concat_strips(col_name: str) -> str:
            indices_expr = f"sequence(0, {(self.width - 1) // STRIP_SLOTS})"
            strip_expr = f"coalesce(strips[number].{col_name}, array_repeat(NULL, {STRIP_SLOTS}))"
            return f"flatten(transform({indices_expr}, number -> {strip_expr})) AS {col_name}"

        if self.width <= STRIP_SLOTS:
            return (
                self.with_slot(df)
                .groupBy(*group_cols)
                .agg(*map(aggregate_by_lane, agg_funcs))
            )
        return (
            self.with_slot(df)
            .groupBy(*group_cols, "strip")
            .agg(*map(aggregate_by_lane, agg_funcs))
            .groupBy(*group_cols)
            .agg(
                map_from_entries(
                    collect_list(struct("strip", struct(*agg_funcs)))
                ).alias("strips")
            )
            .selectExpr(*group_cols, *map(concat_strips, agg_funcs))
        )


def index_ballot_parties(votes_df: DataFrame) -> Ballots | None:
    """Build the party index for each race. Return None if there are no parties, too many, or null party names."""
    pairs = (
        votes_df.select(*RACE_KEY, "party").distinct().limit(_MAX_PAIRS + 1).toArrow()
    )
    if (
        not 0 < pairs.num_rows <= _MAX_PAIRS
        or pairs.nbytes > _MAX_BYTES
        or pairs["party"].null_count
    ):
        return None
    races = (
        pairs.group_by(RACE_KEY)
        .aggregate([("party", "list")])
        .rename_columns({"party_list": "parties"})
    )
    width = pc.max(pc.list_value_length(races["parties"])).as_py()
    return (
        Ballots(broadcast(votes_df.sparkSession.createDataFrame(races)), width)
        if width <= MAX_SLOTS
        else None
    )
