"""Results per site and per *scope*, the municipality or department in which a contest is won."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, when

from ballotgrid.functions.keys import site_key
from ballotgrid.functions.numbers import round_coord, round_share
from ballotgrid.model import RESULT_COUNTS, SCOPE_KEY, SITE_KEY, TURNOUT_COUNTS
from ballotgrid.operators.turnout import sum_site_turnout
from ballotgrid.operators.votes import (
    entry_at_rank,
    roll_up_standings,
    get_party_votes,
    with_winner,
)


def join_sites(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two site-level aggregates on race and site. Both are already partitioned by that join key."""
    return (
        left.drop("site")
        .join(right.drop("site"), SITE_KEY, how)
        .withColumn("site", site_key())
    )


def join_site_turnout(
    turnout: DataFrame, sites: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each site's turnout to its standings. Valid votes are the sum of party votes, not the reported figure.

    `how` is the join type: `left` keeps the sites with turnout, `inner` those with both turnout and
    standings, and `full` those with either. Missing counts are filled with 0.
    """
    filled_counts = {name: expr(f"coalesce({name}, 0)") for name in RESULT_COUNTS}
    derived_cols = {
        "ranking": coalesce("ranking", array()),
        "valid_rate": round_share("valid_votes", "cast_votes"),
    }
    return join_sites(sum_site_turnout(turnout), sites, how).withColumns(
        filled_counts | derived_cols
    )


def with_scope(sites: DataFrame, contests: DataFrame) -> DataFrame:
    """Add each contest's `scope_level` and `scope`, dropping rows whose contest is not in `contests`."""
    scope = when(col("scope_level") == "municipality", col("municipality")).otherwise(
        col("dept")
    )
    return sites.join(contests.select("contest", "scope_level"), "contest").withColumn(
        "scope", scope
    )


def with_department_scope(sites: DataFrame) -> DataFrame:
    """Add `scope_level` and `scope` for a contest that is known to be decided at department level."""
    return sites.withColumns({"scope_level": lit("department"), "scope": col("dept")})


def summarize_scopes(sites: DataFrame) -> DataFrame:
    """Return the site count, ballot counts, valid rate, ranking and winner for each scope."""
    scopes = roll_up_standings(sites, SCOPE_KEY, TURNOUT_COUNTS)
    return with_winner(scopes).withColumn(
        "valid_rate", round_share("valid_votes", "cast_votes")
    )


def with_scope_winner_share(sites: DataFrame, scopes: DataFrame) -> DataFrame:
    """Add the winner of each site's scope and that party's vote share at the site, even if it lost there."""
    winners = scopes.select(*SCOPE_KEY, entry_at_rank()["party"].alias("scope_winner"))
    share = round_share(get_party_votes("scope_winner"), "valid_votes")
    return sites.join(winners, SCOPE_KEY, "left").withColumn(
        "scope_winner_share", share
    )


def filter_mappable_sites(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Keep the sites that have valid votes, a name and coordinates, and add their `x` and `y`."""
    valid_sites = sites.where((col("valid_votes") > 0) & col("site_name").isNotNull())
    return valid_sites.join(points, "site")


def inherit_coordinates(sites: DataFrame, previous_results: DataFrame) -> DataFrame:
    """Add each site's rounded `x` and `y` from `previous_results`. Unmatched sites get nulls."""
    join_key = ["contest", "dept", "site"]
    return sites.join(
        previous_results.select(
            *join_key, round_coord("x").alias("x"), round_coord("y").alias("y")
        ),
        join_key,
        "left",
    )
