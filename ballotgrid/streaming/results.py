"""Streaming results that track the latest snapshot of each race.

A micro-batch may contain a partial snapshot or several snapshots. A race is *affected* if the batch has rows of
its latest snapshot so far. Those rows are merged with the stored rows of that snapshot, or replace an older one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ballotgrid.functions.keys import site_key
from ballotgrid.functions.numbers import round_share, totals
from ballotgrid.model import RACE_KEY, SNAPSHOT_KEY
from ballotgrid.operators.snapshots import (
    list_snapshots,
    get_latest_snapshots,
    get_latest_incoming_snapshots,
    summarize_snapshots,
    explode_party_votes,
)
from ballotgrid.operators.votes import filter_listed_contests, with_valid_votes
from ballotgrid.sinks.store import VersionedStore
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.streaming.runner import FOLDER, start_stream
from ballotgrid.workspace import materialize_lookup, materialize, resolve_output_folder


def start_scope_results_stream(
    live_counts: DataFrame, contests: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the latest snapshot rows in the `stations` store and per-scope summaries in `scopes`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        station_store, scope_store = (
            VersionedStore(batch_df.sparkSession, f"{folder}/{name}", RACE_KEY)
            for name in ("stations", "scopes")
        )
        if scope_store.has_batch(batch_id):
            return
        affected = _get_affected_snapshots(
            filter_listed_contests(batch_df, contests), scope_store
        )
        if not station_store.has_batch(batch_id):
            station_store.append(
                batch_df.join(affected, SNAPSHOT_KEY, "left_semi"),
                batch_id,
                cleared=affected.where("is_new"),
            )
        scope_store.replace(
            summarize_snapshots(station_store.read(within=affected), contests),
            affected.select(*RACE_KEY),
            batch_id,
        )

    return start_stream(live_counts, process_batch, folder, every)


def stream_scope_results(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Return the winner and counts per scope, updated from cumulative snapshots that may arrive out of order."""
    tables = Tables.of(spark, data)
    folder = f"{resolve_output_folder(spark, out_dir)}/{FOLDER}/scope_results"
    start_scope_results_stream(
        tables.stream("live_counts"), tables.contests, folder
    ).awaitTermination()
    store = VersionedStore(spark, f"{folder}/scopes", RACE_KEY)
    scopes = (
        store.read()
        if store.exists()
        else summarize_snapshots(tables.empty("live_counts"), tables.contests)
    )
    return scopes.select(
        *RACE_KEY,
        "scope",
        "published_at",
        "stations",
        "valid_votes",
        "cast_votes",
        "registered",
        "winner",
        "winner_share",
    )


def start_site_votes_stream(
    live_counts: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts votes and shares per race, site and party into the `sites` store.

    Rows of the stored snapshot update only their own sites; rows of a newer snapshot replace the whole race.
    Votes with a null party are stored as a separate row, because they count towards the site's shares.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        site_store = VersionedStore(batch_df.sparkSession, f"{folder}/sites", RACE_KEY)
        if site_store.has_batch(batch_id):
            return
        affected = _get_affected_snapshots(batch_df, site_store)
        latest_rows = batch_df.join(affected, SNAPSHOT_KEY, "left_semi")
        incoming_votes = _explode_site_votes(latest_rows)
        changed_sites = materialize(
            latest_rows.select(*SNAPSHOT_KEY, site_key().alias("site")).distinct()
        )
        stored_votes = site_store.read(like=incoming_votes, within=affected).join(
            changed_sites, changed_sites.columns, "left_semi"
        )
        merged_votes = _compute_site_shares(
            incoming_votes.unionByName(stored_votes.select(*incoming_votes.columns))
        )
        site_store.replace(
            merged_votes,
            changed_sites.select(*RACE_KEY, "site"),
            batch_id,
            cleared=affected.where("is_new"),
        )

    return start_stream(live_counts, process_batch, folder, every)


def stream_site_upsert(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Return the map's live votes per site and party, applying upserts and deletes as snapshots arrive."""
    tables = Tables.of(spark, data)
    folder = f"{resolve_output_folder(spark, out_dir)}/{FOLDER}/site_votes"
    start_site_votes_stream(tables.stream("live_counts"), folder).awaitTermination()
    store = VersionedStore(spark, f"{folder}/sites", RACE_KEY)
    site_votes = (
        store.read()
        if store.exists()
        else _compute_site_shares(_explode_site_votes(tables.empty("live_counts")))
    )
    return site_votes.where(col("party").isNotNull()).select(
        *RACE_KEY, "site", "party", "published_at", "votes", "share"
    )


def _get_affected_snapshots(batch_df: DataFrame, store: VersionedStore) -> DataFrame:
    """Return the latest snapshot of each affected race, with `is_new` set if the store has none of its rows."""
    incoming = materialize_lookup(get_latest_snapshots(list_snapshots(batch_df)))
    if not store.exists():
        return incoming.withColumn("is_new", lit(True))
    stored = list_snapshots(store.read(within=incoming))
    affected = get_latest_incoming_snapshots(incoming, stored).join(
        stored.withColumn("is_new", lit(False)), SNAPSHOT_KEY, "left"
    )
    return materialize_lookup(affected.fillna({"is_new": True}))


def _explode_site_votes(live_counts: DataFrame) -> DataFrame:
    return explode_party_votes(
        live_counts, *SNAPSHOT_KEY, site_key().alias("site")
    ).drop("party_ord")


def _compute_site_shares(votes: DataFrame) -> DataFrame:
    party_totals = with_valid_votes(
        votes.groupBy(*SNAPSHOT_KEY, "site", "party").agg(*totals("votes")),
        ["site", *RACE_KEY],
    )
    return party_totals.withColumn("share", round_share("votes", "valid_votes")).drop(
        "valid_votes"
    )
