"""Publish the documents for both rounds directly from landed CSV folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from ballotgrid.functions.keys import extract_dept_code
from ballotgrid.functions.times import stamp_text
from ballotgrid.model import FIRST_ROUND, GOVERNOR, RACE_KEY, RESULT_COUNTS, RUNOFF
from ballotgrid.operators.geography import get_department_slugs
from ballotgrid.operators.reshape import deduplicate_by_priority
from ballotgrid.operators.votes import filter_by_round
from ballotgrid.plans.ingest import count_files
from ballotgrid.plans.results import first_round, governor, runoff
from ballotgrid.sinks.datasets import write_lines, write_table
from ballotgrid.sinks.timestamps import TIMESTAMP
from ballotgrid.sources.count_files import (
    FOLDER_KEY,
    LINE_KEY,
    TALLY_FILE,
    TURNOUT_FILE,
    CountFiles,
    explode_contest_slugs,
    list_folder_files,
    list_count_files,
    list_folders,
)
from ballotgrid.sources.published import read_site_records
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import (
    frees_scratch,
    materialize,
    resolve_output_folder,
    run_concurrently,
)


@frees_scratch
def publish_from_csv_folders(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish both rounds' documents, the governor view and their timestamps from landed CSV folders.

    Valid lines from all batches are combined; incomplete folders and invalid lines are reported. A rerun
    overwrites every document. Returns the site records of both rounds, read back from the output.
    """
    raw_tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    count_tables = _load_count_tables(raw_tables, f"{out}/{count_files.FOLDER}")

    def publish_rounds() -> None:
        first_round.publish_first_round(spark, count_tables, out)
        runoff.published_folder(spark, count_tables, out, anew=True)

    run_concurrently(
        spark,
        publish_rounds,
        lambda: governor.governor_site_view(spark, count_tables, out),
        lambda: _publish_timestamps(raw_tables, out),
    )
    first_round_sites = read_site_records(spark, f"{out}/{first_round.FOLDER}")
    first_round_sites = first_round_sites.withColumns(
        {"round_no": lit(FIRST_ROUND), "dept": extract_dept_code("municipality")}
    )
    runoff_sites = read_site_records(spark, f"{out}/{runoff.FOLDER}", "dept")
    runoff_sites = runoff_sites.withColumns(
        {"round_no": lit(RUNOFF), "contest": lit(GOVERNOR)}
    )
    location_cols = ["site", "municipality", "site_name"]
    return first_round_sites.unionByName(runoff_sites).select(
        *RACE_KEY, *location_cols, *RESULT_COUNTS, "scope_winner_share", "x", "y"
    )


def _load_count_tables(raw_tables: Tables, report_dir: str) -> Tables:
    """Replace `turnout` and `tallies` with data from complete folders. Runoff folders may use either slug spelling."""
    folders = list_folders(list_count_files(raw_tables.file_lines)).join(
        get_department_slugs(raw_tables.areas), "dept_slug"
    )
    is_first_round = (col("round_no") == FIRST_ROUND) & (col("spelling") == 0)
    is_runoff = (col("round_no") == RUNOFF) & (col("contest") == GOVERNOR)
    folders = folders.join(explode_contest_slugs(raw_tables.contests), "contest_slug")
    folders = materialize(folders.where(is_first_round | is_runoff))
    selected_folders = deduplicate_by_priority(
        folders.where("is_complete"), ["batch", *RACE_KEY], ["spelling"]
    )
    files = CountFiles(
        raw_tables.file_lines, list_folder_files(selected_folders), RACE_KEY
    )

    missing_file = when(col("turnout_file").isNull(), TURNOUT_FILE).otherwise(
        TALLY_FILE
    )
    incomplete_folders = folders.where("NOT is_complete").select(
        *FOLDER_KEY, concat(lit("no "), missing_file).alias("reason")
    )
    turnout, tallies, *_ = run_concurrently(
        raw_tables.spark,
        lambda: materialize(files.turnout().drop(*LINE_KEY)),
        lambda: materialize(files.tallies(every_line=True).drop(*LINE_KEY)),
        lambda: write_table(files.unsound_lines(), f"{report_dir}/unsound_lines"),
        lambda: write_table(incomplete_folders, f"{report_dir}/incomplete_folders"),
    )
    return raw_tables.replacing(turnout=turnout, tallies=tallies)


def _publish_timestamps(raw_tables: Tables, out: str) -> None:
    """Publish the freshness timestamps for both rounds.

    The first round uses the latest department timestamp. Each runoff uses its highest-priority file,
    with ties broken by the latest timestamp.
    """
    dept_timestamps = filter_by_round(
        count_files.get_department_timestamps(raw_tables), FIRST_ROUND
    )
    latest = dept_timestamps.agg(stamp_text(F.max("published_at")).alias("value"))
    write_lines(latest.dropna(), f"{out}/{first_round.FOLDER}/{TIMESTAMP}")
    preferred_timestamp = expr(
        "max(struct(-priority, published_at, stamp_text)).stamp_text AS value"
    )
    runoff_timestamps = (
        count_files.select_runoff_timestamps(raw_tables)
        .dropna(subset=["priority"])
        .groupBy("dept")
        .agg(preferred_timestamp)
    )
    write_lines(runoff_timestamps, f"{out}/{runoff.FOLDER}/{TIMESTAMP}", ["dept"])
