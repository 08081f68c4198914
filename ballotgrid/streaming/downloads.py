"""Streaming ingestion of workbook downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from ballotgrid.functions.numbers import total, totals
from ballotgrid.operators.sheets import (
    FEED_CONTEST_KEY,
    get_current_sheets,
    summarize_sheets,
    merge_current_sheets,
)
from ballotgrid.operators.snapshots import sum_party_votes
from ballotgrid.plans.ingest.workbooks import (
    IngestedCount,
    read_sheet_metadata,
    read_stations,
)
from ballotgrid.sinks.datasets import write_table
from ballotgrid.sources.downloads import get_rejected_downloads
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.streaming.runner import FOLDER, start_stream
from ballotgrid.workspace import (
    materialize_lookup,
    resolve_output_folder,
    run_concurrently,
    spread,
)


def start_downloads_stream(
    downloads: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains an `IngestedCount` and writes unreadable downloads to `quarantine`."""
    return start_stream(
        downloads,
        lambda batch_df, batch_id: ingest_batch(batch_df, batch_id, folder),
        folder,
        trigger_interval,
    )


def ingest_batch(downloads: DataFrame, batch_id: int, folder: str) -> None:
    """Upsert the micro-batch's sheets that were received after the currently stored ones.

    The sheets table is committed last to keep retries idempotent: until then, a replayed batch
    compares against the same sheets and rewrites the same rows.
    """
    spark = downloads.sparkSession
    ingested = IngestedCount(spark, folder)
    if not ingested.sheets.has_batch(batch_id):
        downloads = spread(downloads, "download_id")
        metadata_rows = read_sheet_metadata(downloads)
        incoming_sheets = get_current_sheets(summarize_sheets(metadata_rows))

        def upsert_stations() -> DataFrame:
            merged = materialize_lookup(
                merge_current_sheets(
                    ingested.sheets.read(like=incoming_sheets), incoming_sheets
                )
            )
            new_sheets = merged.where("is_new")
            ingested.stations.replace(
                read_stations(downloads, new_sheets),
                new_sheets.select(*FEED_CONTEST_KEY),
            )
            return merged.drop("is_new")

        def quarantine_rejected() -> None:
            write_table(
                get_rejected_downloads(downloads, metadata_rows),
                f"{folder}/quarantine/batch_id={batch_id}",
            )

        sheets, _ = run_concurrently(spark, upsert_stations, quarantine_rejected)
        ingested.sheets.replace(sheets, sheets.select(*FEED_CONTEST_KEY), batch_id)
    ingested.publish_timestamps()


def stream_download_ingest(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Return the latest valid sheet per feed and contest with its totals, ignoring failed downloads."""
    tables = Tables.of(spark, data)
    folder = f"{resolve_output_folder(spark, out_dir)}/{FOLDER}/downloads"
    start_downloads_stream(tables.stream("downloads"), folder).awaitTermination()
    if not IngestedCount(spark, folder).sheets.exists():
        ingest_batch(tables.empty("downloads"), -1, folder)
    ingested = IngestedCount(spark, folder)
    sheet_totals = (
        ingested.stations.read()
        .groupBy(*FEED_CONTEST_KEY)
        .agg(
            count("*").alias("station_rows"),
            total(sum_party_votes()).alias("valid_votes"),
            *totals("cast_votes"),
        )
    )
    sheets = ingested.sheets.read().select(
        *FEED_CONTEST_KEY, "download_id", "published_at", "versions"
    )
    return sheets.join(sheet_totals, FEED_CONTEST_KEY, "left").fillna(0)
