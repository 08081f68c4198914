"""Validation rules for tally sheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    concat_ws,
    count,
    count_distinct,
    expr,
    least,
    lit,
    split,
    when,
)

from ballotgrid.functions.columns import ColumnOrName
from ballotgrid.functions.numbers import total
from ballotgrid.model import COUNT_COLUMNS, STATION_KEY
from ballotgrid.operators.ballots import Ballots

# Counts that must reconcile; `real_valid` and `real_cast` only duplicate two of these.
BALANCE_CHECK_COLUMNS = [
    "registered",
    "reported_valid",
    "blank_votes",
    "null_votes",
    "cast_votes",
]

_MASK_BITS = 64


def _any(condition: str) -> Column:
    return bool_or(expr(condition))


def find_rule_violations(
    turnout: DataFrame,
    tallies: DataFrame,
    ballots: Ballots | None,
    check_real_counts: bool = True,
) -> DataFrame:
    """Return every invalid station in either table, with its `row_count` and comma-separated violated `rules`.

    Each turnout row is validated independently, and a comparison with a null count is not a violation.
    Both tables are aggregated to one row per station before the join, so duplicates do not fan out. With
    indexed `ballots`, a station's distinct parties are counted with a bitmask, avoiding an extra shuffle.
    """
    count_cols = COUNT_COLUMNS if check_real_counts else BALANCE_CHECK_COLUMNS
    turnout_stats = turnout.groupBy(*STATION_KEY).agg(
        count("*").alias("sheets"),
        F.min("reported_valid").alias("least_valid"),
        F.max("reported_valid").alias("most_valid"),
        F.min(least(*count_cols)).alias("least_count"),
        _any(" OR ".join(f"{name} IS NULL" for name in count_cols)).alias("has_gap"),
        _any("reported_valid + blank_votes + null_votes <> cast_votes").alias(
            "is_unbalanced"
        ),
        _any("cast_votes > registered").alias("is_overfull"),
        _any("real_valid <> reported_valid OR real_cast <> cast_votes").alias(
            "is_contradicted"
        ),
    )
    party_count = count_distinct("party")
    if ballots and ballots.width <= _MASK_BITS:
        tallies = ballots.with_slot(tallies)
        party_count = expr("bit_count(bit_or(shiftleft(1L, slot)))")
    tally_stats = tallies.groupBy(*STATION_KEY).agg(
        count("*").alias("cells"),
        party_count.alias("parties"),
        total("votes").alias("party_sum"),
        F.min("votes").alias("least_votes"),
    )
    rules = {
        "no_turnout": "sheets IS NULL",
        "no_tallies": "cells IS NULL",
        "repeated_turnout": "sheets > 1",
        "repeated_party": "cells > parties",
        "missing_count": "has_gap",
        "negative_count": "least(least_count, least_votes) < 0",
        "party_sum": "party_sum <> least_valid OR party_sum <> most_valid",
        "cast_sum": "is_unbalanced",
        "over_registered": "is_overfull",
    }
    if check_real_counts:
        rules["real_differs"] = "is_contradicted"
    violated_rules = concat_ws(
        ",", *(when(expr(condition), rule) for rule, condition in rules.items())
    )
    invalid_stations = (
        turnout_stats.join(tally_stats, STATION_KEY, "full")
        .withColumn("rules", violated_rules)
        .where("rules <> ''")
    )
    return invalid_stations.selectExpr(
        *STATION_KEY, "rules", "greatest(sheets, cells) AS row_count"
    )


def violates_any(rules: ColumnOrName, *rule_names: str) -> Column:
    """Return whether a station's violated `rules` include any of `rule_names`."""
    return arrays_overlap(split(rules, ","), lit(list(rule_names)))


def collapse_copies(df: DataFrame) -> DataFrame:
    """Deduplicate identical rows, recording the number of occurrences in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))
