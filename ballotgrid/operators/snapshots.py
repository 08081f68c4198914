"""Operators for the provisional count, which arrives as *snapshots*.

A snapshot contains a race's full count, so it supersedes earlier snapshots and is never summed with
them. The latest snapshot has the greatest `published_at`, with ties broken by the greatest `received_at`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lag,
    lit,
    posexplode_outer,
    struct,
    when,
)

from ballotgrid.functions.columns import ColumnOrName
from ballotgrid.functions.keys import municipality_code
from ballotgrid.functions.numbers import coalesce_zero, total, totals
from ballotgrid.model import RACE_KEY, SNAPSHOT_KEY, STATION_KEY
from ballotgrid.operators.reshape import distinct_before_aggregate
from ballotgrid.operators.results import with_scope
from ballotgrid.operators.salting import SaltedTable
from ballotgrid.operators.votes import party_votes, compute_standings, with_winner
from ballotgrid.workspace import materialize_lookup


def issue() -> Column:
    """Return a snapshot's timestamps as a struct that sorts chronologically."""
    return struct("published_at", "received_at")


def sum_party_votes() -> Column:
    """Return a station row's valid votes by summing its `party_votes` array."""
    return expr(
        "coalesce(aggregate(party_votes.votes, 0L, (so_far, votes) -> so_far + coalesce(votes, 0)), 0)"
    )


def explode_party_votes(df: DataFrame, *keep_cols: ColumnOrName) -> DataFrame:
    """Explode station rows into long-format votes. A null or empty array yields one row with a null party."""
    entries = df.select(
        *keep_cols, posexplode_outer("party_votes").alias("party_ord", "entry")
    )
    return entries.select("*", "entry.party", "entry.votes").drop("entry")


def list_snapshots(df: DataFrame) -> DataFrame:
    """Return the distinct snapshot keys in `df`."""
    return distinct_before_aggregate(df, *SNAPSHOT_KEY)


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot key for each race."""
    return (
        snapshots.groupBy(*RACE_KEY)
        .agg(F.max(issue()).alias("issue"))
        .select(*RACE_KEY, "issue.*")
    )


def get_latest_incoming_snapshots(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each race's latest `incoming` snapshot, unless a `stored` snapshot is newer."""
    combined = incoming.withColumn("has_arrived", lit(True)).unionByName(
        stored.withColumn("has_arrived", lit(False))
    )
    latest = combined.groupBy(*RACE_KEY).agg(
        F.max(struct("published_at", "received_at", "has_arrived")).alias("issue")
    )
    return latest.where("issue.has_arrived").select(
        *RACE_KEY, "issue.published_at", "issue.received_at"
    )


def get_previous_issue_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each race's latest snapshot among those published before its most recent `published_at`."""
    max_published_at = F.max("published_at").over(Window.partitionBy(*RACE_KEY))
    return get_latest_snapshots(
        snapshots.withColumn("latest", max_published_at).where("published_at < latest")
    )


def get_latest_snapshot_rows(df: DataFrame) -> DataFrame:
    """Return all rows of each race's latest snapshot."""
    return df.join(
        materialize_lookup(get_latest_snapshots(list_snapshots(df))),
        SNAPSHOT_KEY,
        "left_semi",
    )


def summarize_snapshots(df: DataFrame, contests: DataFrame) -> DataFrame:
    """Compute station count, totals and winner per snapshot and scope. Each site is assigned its lowest municipality code."""
    site_cols = ["locality", "site_no", *SNAPSHOT_KEY]
    scope_cols = ["scope", *SNAPSHOT_KEY]
    site_locations = (
        df.groupBy(*site_cols, "province_no", "section_no")
        .count()
        .groupBy(*site_cols)
        .agg(
            F.min(municipality_code()).alias("municipality"),
            F.sum("count").alias("row_count"),
        )
    )
    scoped_df = SaltedTable(with_scope(site_locations, contests), site_cols).join_to(df)
    station_count = count_distinct("station").alias("stations")
    counts = scoped_df.groupBy(*scope_cols).agg(
        station_count, *totals("cast_votes", "registered")
    )
    return counts.join(
        with_winner(
            compute_standings(
                party_votes(explode_party_votes(scoped_df, *scope_cols), scope_cols),
                scope_cols,
            )
        ),
        scope_cols,
    )


def compute_station_totals(df: DataFrame) -> DataFrame:
    """Sum `valid_votes` and `cast_votes` per snapshot and station."""
    return df.groupBy(*SNAPSHOT_KEY, "station").agg(
        total(sum_party_votes()).alias("valid_votes"), *totals("cast_votes")
    )


def compare_stations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two `compute_station_totals` results, with each station's change type in `outcome`."""

    def prefix_totals(station_totals: DataFrame, prefix: str) -> DataFrame:
        return station_totals.selectExpr(
            *STATION_KEY,
            f"valid_votes AS {prefix}_valid",
            f"cast_votes AS {prefix}_cast",
        )

    outcome = (
        when(col("old_valid").isNull(), "inserted")
        .when(col("new_valid").isNull(), "deleted")
        .when(expr("old_valid = new_valid AND old_cast = new_cast"), "unchanged")
        .otherwise("updated")
    )
    joined = prefix_totals(old, "old").join(
        prefix_totals(new, "new"), STATION_KEY, "full"
    )
    return joined.select(
        *RACE_KEY,
        "station",
        outcome.alias("outcome"),
        "old_valid",
        "old_cast",
        "new_valid",
        "new_cast",
    )


def build_change_log(df: DataFrame) -> DataFrame:
    """Count the stations each snapshot added, removed and revised relative to the previous snapshot.

    Each station is compared with its own previous occurrence. These transitions are aggregated per
    pair of snapshots first, and only then filtered to consecutive pairs.
    """
    station_window = Window.partitionBy(*STATION_KEY).orderBy(
        "published_at", "received_at"
    )
    lag_columns = {
        "last_seen": lag(issue()).over(station_window),
        "differs": lag("valid_votes").over(station_window) != col("valid_votes"),
    }
    transitions = (
        compute_station_totals(df)
        .withColumns(lag_columns)
        .groupBy(*SNAPSHOT_KEY, "last_seen")
        .agg(
            count("*").alias("stations"),
            count_if("differs").alias("revised"),
            *totals("valid_votes"),
        )
    )

    race_window = Window.partitionBy(*RACE_KEY).orderBy("published_at", "received_at")
    # Following rows with the same `published_at` were received later, so only a newer publication can mark a snapshot late.
    min_following_received_at = F.min("received_at").over(
        race_window.rowsBetween(1, Window.unboundedFollowing)
    )
    snapshots = (
        transitions.groupBy(*SNAPSHOT_KEY)
        .agg(
            *totals("stations", "valid_votes"),
            expr("collect_list(struct(last_seen, stations, revised)) AS steps"),
        )
        .withColumns(
            {
                "previous": lag(issue()).over(race_window),
                "previous_stations": lag("stations", default=0).over(race_window),
                "vote_change": col("valid_votes")
                - lag("valid_votes", default=0).over(race_window),
                "is_late": coalesce(
                    min_following_received_at < col("received_at"), lit(False)
                ),
            }
        )
    )
    retained = get(
        F.filter("steps", lambda step: step["last_seen"] == col("previous")), 0
    )
    return snapshots.select(
        *SNAPSHOT_KEY,
        "stations",
        (col("stations") - coalesce_zero(retained["stations"])).alias("added"),
        (col("previous_stations") - coalesce_zero(retained["stations"])).alias(
            "removed"
        ),
        coalesce_zero(retained["revised"]).alias("revised"),
        "vote_change",
        "is_late",
    )
