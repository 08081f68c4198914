"""Provisional count jobs: current state, snapshot history and reconciliation against the final count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lag, lit

from ballotgrid.functions.keys import municipality_code, site_key
from ballotgrid.functions.numbers import totals
from ballotgrid.model import GOVERNOR, RACE_KEY, SNAPSHOT_KEY, STATION_KEY
from ballotgrid.operators.snapshots import (
    build_change_log,
    compare_stations,
    get_latest_snapshot_rows,
    list_snapshots,
    sum_party_votes,
    get_latest_incoming_snapshots,
    get_previous_issue_snapshots,
    compute_station_totals,
    explode_party_votes,
)
from ballotgrid.operators.votes import (
    filter_by_contest,
    party_votes,
    compute_standings,
    with_winner,
)
from ballotgrid.sinks.store import VersionedStore
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import (
    frees_scratch,
    materialize_lookup,
    materialize,
    resolve_output_folder,
)

FOLDER = "live"


@frees_scratch
def latest_snapshot(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Overwrite each race's stored count with its latest snapshot and return all current rows.

    A race is left unchanged if the input has no snapshots for it, or only older ones.
    """
    live_counts = Tables.of(spark, data).live_counts
    store = VersionedStore(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/{FOLDER}/current_count",
        RACE_KEY,
    )
    incoming = materialize_lookup(
        get_latest_incoming_snapshots(
            list_snapshots(live_counts), list_snapshots(store.read(like=live_counts))
        )
    )
    store.append(
        live_counts.join(incoming, SNAPSHOT_KEY, "left_semi"), cleared=incoming
    )
    return store.read().select(
        *RACE_KEY,
        "station",
        "published_at",
        "received_at",
        site_key().alias("site"),
        municipality_code().alias("municipality"),
        "registered",
        "cast_votes",
        sum_party_votes().alias("valid_votes"),
    )


def snapshot_merge(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Merge each race's latest snapshot into the stored station table and return the changes.

    A new store is seeded from each race's previous publication. A race is left unchanged unless the
    input has a snapshot at least as recent as the stored one.
    """
    live_counts = Tables.of(spark, data).live_counts
    store = VersionedStore(
        spark, f"{resolve_output_folder(spark, out_dir)}/{FOLDER}/stations", RACE_KEY
    )
    snapshots = materialize_lookup(list_snapshots(live_counts))

    def get_station_totals(snapshot_keys: DataFrame) -> DataFrame:
        return compute_station_totals(
            live_counts.join(snapshot_keys, SNAPSHOT_KEY, "left_semi")
        )

    if not store.exists():
        seed_snapshots = materialize_lookup(get_previous_issue_snapshots(snapshots))
        store.replace(
            get_station_totals(seed_snapshots), seed_snapshots.select(*RACE_KEY)
        )
    previous_state = store.read()
    incoming = materialize_lookup(
        get_latest_incoming_snapshots(snapshots, list_snapshots(previous_state))
    )
    store.replace(get_station_totals(incoming), incoming.select(*RACE_KEY))
    return compare_stations(
        *(
            state.join(incoming, RACE_KEY, "left_semi")
            for state in (previous_state, store.read())
        )
    )


def snapshot_changes(spark: SparkSession, data: Data) -> DataFrame:
    """Return a change log comparing each snapshot with the previous one and flagging out-of-order arrivals."""
    return build_change_log(Tables.of(spark, data).live_counts)


def count_progress(spark: SparkSession, data: Data) -> DataFrame:
    """Return the stations counted, leader and lead changes for each governor race at each publication time."""
    live_counts = filter_by_contest(Tables.of(spark, data).live_counts, GOVERNOR)
    station_counts = live_counts.groupBy(*SNAPSHOT_KEY).agg(
        count_distinct("station").alias("stations")
    )
    leaders = with_winner(
        compute_standings(
            party_votes(explode_party_votes(live_counts, *SNAPSHOT_KEY), SNAPSHOT_KEY),
            SNAPSHOT_KEY,
        )
    )
    last_received_at = F.max("received_at").over(
        Window.partitionBy(*RACE_KEY, "published_at")
    )
    snapshots = station_counts.join(leaders, SNAPSHOT_KEY).withColumn(
        "last_receipt", last_received_at
    )
    deduplicated = snapshots.where("received_at = last_receipt")

    race_window = Window.partitionBy(*RACE_KEY).orderBy("published_at")
    return deduplicated.select(
        "round_no",
        "dept",
        "published_at",
        "stations",
        "valid_votes",
        col("winner").alias("leader"),
        col("winner_share").alias("leader_share"),
        (col("valid_votes") - lag("valid_votes", default=0).over(race_window)).alias(
            "new_votes"
        ),
        coalesce(lag("winner").over(race_window) != col("winner"), lit(False)).alias(
            "lead_changed"
        ),
    )


def live_versus_final(spark: SparkSession, data: Data) -> DataFrame:
    """Return each station and party whose votes differ between the latest provisional count and the final count."""
    tables = Tables.of(spark, data)
    key_cols = [*STATION_KEY, "party"]
    latest_rows = get_latest_snapshot_rows(tables.live_counts)
    live_votes = explode_party_votes(latest_rows, *STATION_KEY).selectExpr(
        *key_cols, "votes AS live_votes"
    )
    live_stations = materialize(latest_rows.select(*STATION_KEY).distinct())
    races = materialize_lookup(live_stations.select(*RACE_KEY).distinct())
    # Tallies have about one row per station and party, so pre-aggregating before the join would only add a shuffle.
    final_votes = tables.tallies.join(races, RACE_KEY, "left_semi").join(
        live_stations, STATION_KEY, "left_semi"
    )
    final_votes = final_votes.selectExpr(
        *key_cols, "votes AS final_votes", "1 AS stored_rows"
    )

    # Keep the station-level subtotal row (null party) to check whether the station exists in the final count.
    return (
        live_votes.unionByName(final_votes, allowMissingColumns=True)
        .groupingSets([key_cols, STATION_KEY], *key_cols)
        .agg(*totals("live_votes", "final_votes", "stored_rows"))
        .where("party IS NULL OR live_votes <> final_votes")
        .withColumn(
            "stored_rows", F.max("stored_rows").over(Window.partitionBy(*STATION_KEY))
        )
        .where("party IS NOT NULL AND stored_rows > 0")
        .selectExpr(
            *RACE_KEY,
            "station",
            "party",
            "live_votes",
            "final_votes",
            "final_votes - live_votes AS difference",
        )
    )
