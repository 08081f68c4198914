"""Jobs that ingest raw workbook downloads into the current vote count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    row_number,
    when,
)

from ballotgrid.functions.numbers import round_share
from ballotgrid.model import (
    ADMIN_COLUMNS,
    COUNT_COLUMNS,
    GOVERNOR_SLUGS,
    RACE_KEY,
    STATION_KEY,
)
from ballotgrid.operators.sheets import (
    FEED_CONTEST_KEY,
    FIRST_HEADER,
    get_current_sheets,
    describe_blocks,
    summarize_sheets,
    find_sheet_errors,
    extract_station_records,
    extract_tallies,
    extract_turnout,
)
from ballotgrid.operators.turnout import admin_sort_order
from ballotgrid.operators.votes import party_votes, with_valid_votes
from ballotgrid.sinks.datasets import write_table
from ballotgrid.sinks.store import VersionedStore
from ballotgrid.sinks.timestamps import write_timestamps
from ballotgrid.sources.count_files import explode_contest_slugs
from ballotgrid.sources.downloads import (
    get_download_statuses,
    read_workbook_rows,
    get_rejected_downloads,
)
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import (
    materialize_lookup,
    materialize,
    resolve_output_folder,
    run_concurrently,
    scratch_scope,
)

FOLDER = "ingest"

_CODE_COLUMNS = ["province_no", "section_no", "locality", "site_no", "station"]


class IngestedCount:
    """The current vote count stored in a folder: each feed's active `sheets` and their `stations`.

    Turnout and votes share one station record, so they always come from the same download.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.sheets = VersionedStore(spark, f"{folder}/sheets", ["round_no"])
        self.stations = VersionedStore(
            spark,
            f"{folder}/stations",
            ["round_no", "dept", "contest_slug"],
            admin_sort_order(),
        )

    def as_tables(self, contests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the `turnout` and `tallies` tables for stations with no null codes; see `unplaced` for the rest.

        The contest name falls back to the sheet's slug when there is no match in `contests`.
        """
        valid_stations = self.stations.read().dropna(subset=_CODE_COLUMNS)
        joined = valid_stations.join(
            explode_contest_slugs(contests), "contest_slug", "left"
        )
        records = joined.withColumn("contest", coalesce("contest", "contest_slug"))
        turnout = records.select(*RACE_KEY, *ADMIN_COLUMNS, *COUNT_COLUMNS)
        return turnout, records.select(
            *STATION_KEY, "locality", "site_no", inline("party_votes")
        )

    def unplaced(self) -> DataFrame:
        """Return station rows that match no site because a code is null, with their votes and the `missing` codes."""
        missing_codes = array_compact(
            array(*(when(col(code).isNull(), code) for code in _CODE_COLUMNS))
        )
        rows = (
            self.stations.read()
            .withColumn("missing", missing_codes)
            .where("size(missing) > 0")
        )
        return rows.select(
            *FEED_CONTEST_KEY, "download_id", "row_no", "party_votes", "missing"
        )

    def publish_timestamps(self) -> None:
        """Write the stored count's last-updated timestamp for each department and round."""
        write_timestamps(self.sheets.read(), f"{self.folder}/timestamps")


def read_sheet_metadata(downloads: DataFrame) -> DataFrame:
    """Read and materialize the download status and header rows needed to identify the current sheets."""
    return materialize(
        read_workbook_rows(downloads, starting_with=FIRST_HEADER).drop("is_number")
    )


def read_stations(downloads: DataFrame, sheets: DataFrame) -> DataFrame:
    """Read and materialize the station records of `sheets`, opening only the workbooks that contain them."""
    return materialize(
        extract_station_records(
            read_workbook_rows(downloads.join(sheets, "download_id", "left_semi")),
            sheets,
        )
    )


@scratch_scope()
def ingest_downloads(downloads: DataFrame, out: str) -> IngestedCount:
    """Upsert the latest sheet per feed and contest, overwriting stored rows for those keys only.

    Unreadable downloads, headerless sheets and invalid blocks are reported under `problems` and leave
    the existing data unchanged. Reruns are idempotent, including after an interrupted run.
    """
    spark = downloads.sparkSession
    ingested = IngestedCount(spark, f"{out}/{FOLDER}")
    sheets = summarize_sheets(read_sheet_metadata(downloads))

    def upsert_count() -> None:
        current_sheets = materialize_lookup(get_current_sheets(sheets))
        keys = current_sheets.select(*FEED_CONTEST_KEY)

        def upsert_sheets() -> None:
            ingested.sheets.replace(current_sheets, keys)
            ingested.publish_timestamps()

        run_concurrently(
            spark,
            lambda: ingested.stations.replace(
                read_stations(downloads, current_sheets), keys
            ),
            upsert_sheets,
        )

    run_concurrently(
        spark,
        upsert_count,
        lambda: write_table(find_sheet_errors(sheets), f"{ingested.folder}/problems"),
    )
    return ingested


def ingest_workbook_tallies(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Ingest the downloads and return the current votes per station and party. Empty cells become null."""
    ingested = ingest_downloads(
        Tables.of(spark, data).downloads, resolve_output_folder(spark, out_dir)
    )
    return extract_tallies(ingested.stations.read())


def ingest_workbook_turnout(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Ingest the downloads and return the current typed station rows with their publication time."""
    ingested = ingest_downloads(
        Tables.of(spark, data).downloads, resolve_output_folder(spark, out_dir)
    )
    return extract_turnout(ingested.stations.read())


def results_from_downloads(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Run the election-night pipeline: ingest the downloads, then write the standings of each governor race.

    Station rows with a missing code count toward the totals but cannot be mapped. They are reported under `unplaced`.
    """
    out = resolve_output_folder(spark, out_dir)
    ingested = ingest_downloads(Tables.of(spark, data).downloads, out)
    race_key = ["round_no", "dept"]
    is_governor = col("contest_slug") == GOVERNOR_SLUGS[0]

    votes = with_valid_votes(
        party_votes(
            extract_tallies(ingested.stations.read().where(is_governor)), race_key
        ),
        race_key,
    )
    timestamps = (
        ingested.sheets.read()
        .where(is_governor)
        .groupBy(*race_key)
        .agg(F.max("published_at").alias("published_at"))
    )
    standings = votes.select(
        *race_key,
        "party",
        "votes",
        round_share("votes", "valid_votes").alias("share"),
        row_number()
        .over(Window.partitionBy(*race_key).orderBy(desc("votes"), "party"))
        .alias("party_rank"),
    )
    return run_concurrently(
        spark,
        lambda: write_table(
            standings.join(timestamps, race_key), f"{ingested.folder}/standings"
        ),
        lambda: write_table(ingested.unplaced(), f"{ingested.folder}/unplaced"),
    )[0]


def download_status(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Return each response's workbook validation status and publication time.

    Rejected responses are quarantined in full, along with the rejection reason.
    """
    downloads = Tables.of(spark, data).downloads
    out = resolve_output_folder(spark, out_dir)
    statuses = materialize(
        get_download_statuses(read_workbook_rows(downloads, starting_with=FIRST_HEADER))
    )
    write_table(
        get_rejected_downloads(downloads, statuses), f"{out}/{FOLDER}/quarantine"
    )
    return statuses.select(
        "download_id", "feed_id", "status", "file_bytes", "sheets", "published_at"
    )


def workbook_cells(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Return one row per non-empty workbook cell, keyed by cell address. Unreadable workbooks are reported."""
    rows = materialize(read_workbook_rows(Tables.of(spark, data).downloads))
    unreadable = rows.where("status <> 'ok'").selectExpr(
        "download_id", "feed_id", "status AS reason"
    )
    write_table(
        unreadable, f"{resolve_output_folder(spark, out_dir)}/{FOLDER}/unreadable"
    )
    row_key = ["download_id", "sheet_no", "sheet_name", "row_no"]
    cells = rows.select(*row_key, inline(arrays_zip("columns", "texts", "is_number")))
    return cells.selectExpr(
        *row_key, "columns + 1 AS column_no", "texts AS cell_text", "is_number"
    )


def sheet_blocks(spark: SparkSession, data: Data) -> DataFrame:
    """Describe each sheet's vertically stacked blocks and how their differing party columns align."""
    return describe_blocks(read_workbook_rows(Tables.of(spark, data).downloads))
