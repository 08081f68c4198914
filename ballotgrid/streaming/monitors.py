"""Stateful streaming aggregations that monitor the live feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, struct
from pyspark.sql.streaming import StreamingQuery

from ballotgrid.model import RACE_KEY, STATION_KEY
from ballotgrid.operators.snapshots import sum_party_votes
from ballotgrid.sinks.store import VersionedStore
from ballotgrid.sinks.timestamps import write_timestamps
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.streaming.runner import FOLDER, start_stream
from ballotgrid.workspace import materialize_lookup, materialize, resolve_output_folder

_FEED_KEY = ["round_no", "dept"]


def start_freshness_stream(
    live_counts: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains delivery metrics in the `departments` store and publishes `timestamps`.

    The state holds one row count per delivery, regardless of how many stations the delivery contains.
    """

    def publish_metrics(deliveries: DataFrame, batch_id: int) -> None:
        departments = materialize_lookup(_summarize_deliveries(deliveries))
        VersionedStore(deliveries.sparkSession, f"{folder}/departments").overwrite(
            departments
        )
        write_timestamps(departments, f"{folder}/timestamps")

    return start_stream(
        _aggregate_deliveries(live_counts),
        publish_metrics,
        folder,
        trigger_interval,
        "complete",
    )


def stream_freshness(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Return data freshness, maximum delivery delay and reissue count per round and department."""
    tables = Tables.of(spark, data)
    folder = f"{resolve_output_folder(spark, out_dir)}/{FOLDER}/freshness"
    start_freshness_stream(tables.stream("live_counts"), folder).awaitTermination()
    store = VersionedStore(spark, f"{folder}/departments")
    return (
        store.read()
        if store.exists()
        else _summarize_deliveries(_aggregate_deliveries(tables.empty("live_counts")))
    )


def start_revisions_stream(
    live_counts: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts stations with more than one distinct total into the `stations` store.

    The state holds each station's first and last report and its distinct totals. A repeated total adds
    no state, so its size is bounded by the station's registered voters rather than its number of reports.
    """

    def upsert_revisions(histories: DataFrame, batch_id: int) -> None:
        revised = materialize(_filter_revised_stations(histories))
        VersionedStore(histories.sparkSession, f"{folder}/stations", RACE_KEY).replace(
            revised, revised.select(*STATION_KEY)
        )

    return start_stream(
        _aggregate_station_histories(live_counts),
        upsert_revisions,
        folder,
        trigger_interval,
        "update",
    )


def stream_station_revisions(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Return the stations whose valid vote total changed after their first report."""
    tables = Tables.of(spark, data)
    folder = f"{resolve_output_folder(spark, out_dir)}/{FOLDER}/revisions"
    start_revisions_stream(tables.stream("live_counts"), folder).awaitTermination()
    store = VersionedStore(spark, f"{folder}/stations", RACE_KEY)
    return (
        store.read()
        if store.exists()
        else _filter_revised_stations(
            _aggregate_station_histories(tables.empty("live_counts"))
        )
    )


def _aggregate_deliveries(live_counts: DataFrame) -> DataFrame:
    return live_counts.groupBy(*_FEED_KEY, "published_at", "received_at").agg(
        count("*").alias("row_count")
    )


def _summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    departments = deliveries.groupBy(*_FEED_KEY).agg(
        F.max("published_at").alias("published_at"),
        F.max("received_at").alias("received_at"),
        count("*").alias("deliveries"),
        expr("count(*) - count(DISTINCT published_at) AS reissues"),
        F.sum("row_count").alias("row_count"),
        expr(
            "bigint(floor(cast(max(received_at - published_at) AS decimal(20, 6)))) AS max_delay_seconds"
        ),
    )
    return departments.withColumn(
        "round_published_at", F.max("published_at").over(Window.partitionBy("round_no"))
    )


def _aggregate_station_histories(live_counts: DataFrame) -> DataFrame:
    report = struct("published_at", "received_at", "valid_votes")
    return (
        live_counts.withColumn("valid_votes", sum_party_votes())
        .groupBy(*STATION_KEY)
        .agg(
            F.min(report).alias("first"),
            F.max(report).alias("last"),
            collect_set("valid_votes").alias("totals"),
        )
    )


def _filter_revised_stations(histories: DataFrame) -> DataFrame:
    return histories.where("size(totals) > 1").selectExpr(
        *RACE_KEY,
        "station",
        "size(totals) AS versions",
        "first.published_at AS first_published_at",
        "first.valid_votes AS first_valid",
        "last.published_at AS last_published_at",
        "last.valid_votes AS last_valid",
        "array_min(totals) AS min_valid",
        "array_max(totals) AS max_valid",
    )
