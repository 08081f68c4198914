"""Rollups of the stored turnout and tallies for every race, including unlisted contests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from ballotgrid.functions.keys import explode_area_levels
from ballotgrid.functions.numbers import coalesce_zero, round_share
from ballotgrid.functions.text import normalize_name
from ballotgrid.model import FIRST_ROUND, RACE_KEY, RESULT_COUNTS, SITE_KEY
from ballotgrid.operators.results import join_sites
from ballotgrid.operators.turnout import get_site_locations, sum_site_turnout
from ballotgrid.operators.votes import (
    party_votes,
    entry_at_rank,
    explode_ranking,
    compute_site_standings,
    compute_site_totals,
    with_valid_votes,
    with_winner,
)
from ballotgrid.sources.tables import Data, Tables

COUNTRY_CODE = "0"


def site_party_votes(spark: SparkSession, data: Data) -> DataFrame:
    """Compute votes and vote share per site and party.

    For sites without valid votes, the share is null in the first round and 0 in later rounds.
    """
    votes = explode_ranking(
        compute_site_standings(Tables.of(spark, data).tallies),
        *RACE_KEY,
        "site",
        "valid_votes",
    )
    votes = votes.withColumns(
        {"on_ballot": col("votes").isNotNull(), "votes": coalesce_zero("votes")}
    )
    default_share = when(col("round_no") != FIRST_ROUND, 0.0)
    share = coalesce(round_share("votes", "valid_votes", on_zero=None), default_share)
    return votes.select(
        *RACE_KEY,
        "site",
        "party",
        "party_ord",
        "votes",
        "valid_votes",
        "on_ballot",
        share.alias("share"),
    )


def site_turnout(spark: SparkSession, data: Data) -> DataFrame:
    """Compute turnout and ballot rates per site, with both the summed party votes and the reported valid votes."""
    tables = Tables.of(spark, data)
    station_counts = tables.turnout.groupBy(*SITE_KEY).agg(
        count_distinct("station").alias("stations")
    )
    sites = (
        sum_site_turnout(tables.turnout)
        .join(station_counts, SITE_KEY)
        .join(compute_site_totals(tables.tallies), SITE_KEY, "left")
    )
    return sites.fillna({"valid_votes": 0}).select(
        *RACE_KEY,
        "site",
        "municipality",
        "municipality_name",
        "site_name",
        "stations",
        "reported_valid",
        *RESULT_COUNTS,
        round_share("valid_votes", "cast_votes").alias("valid_rate"),
        round_share("blank_votes", "cast_votes").alias("blank_rate"),
        round_share("null_votes", "cast_votes").alias("null_rate"),
    )


def site_winners(spark: SparkSession, data: Data) -> DataFrame:
    """Return each site's winner among all parties and flag ties for first place."""
    sites = with_winner(compute_site_standings(Tables.of(spark, data).tallies))
    is_tie = coalesce(entry_at_rank(2)["votes"] == col("winner_votes"), lit(False))
    return sites.select(
        *RACE_KEY,
        "site",
        "valid_votes",
        "winner",
        "winner_votes",
        "winner_share",
        is_tie.alias("is_tie"),
    )


def level_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Compute exact vote totals and shares per normalised party name at every level from municipality to country."""
    tables = Tables.of(spark, data)
    sites = join_sites(
        compute_site_standings(tables.tallies), get_site_locations(tables.turnout)
    )
    municipality_key = [*RACE_KEY, "province", "municipality"]
    municipality_votes = party_votes(
        explode_ranking(sites, *municipality_key), municipality_key
    ).withColumn("party", normalize_name("party"))
    levels = explode_area_levels(
        municipality="municipality",
        province="province",
        department="dept",
        country=lit(COUNTRY_CODE),
    )
    area_key = ["round_no", "contest", "area_level", "area_code"]
    totals = with_valid_votes(
        party_votes(municipality_votes.select("*", levels), area_key), area_key
    )
    return totals.select(
        *area_key,
        "party",
        "votes",
        round_share("votes", "valid_votes", on_zero=None).alias("share"),
    )
