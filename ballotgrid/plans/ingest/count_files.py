"""Jobs for vote counts delivered as CSV folders: discovery, reading, results, freshness and export."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from ballotgrid.functions.keys import municipality_code, site_key
from ballotgrid.functions.numbers import round_share, totals
from ballotgrid.functions.text import strip_space
from ballotgrid.functions.times import date_text, parse_time, time_text
from ballotgrid.model import (
    ADMIN_COLUMNS,
    COUNT_COLUMNS,
    FIRST_ROUND,
    GOVERNOR_SLUGS,
    RACE_KEY,
    RUNOFF,
)
from ballotgrid.operators.geography import get_department_slugs
from ballotgrid.operators.reshape import deduplicate_by_priority, cross_join_dimension
from ballotgrid.operators.results import join_site_turnout, summarize_scopes, with_scope
from ballotgrid.operators.votes import (
    filter_by_round,
    party_votes,
    explode_ranking,
    compute_site_standings,
    compute_standings,
)
from ballotgrid.sinks.contest_csv import (
    party_columns,
    read_votes_csv,
    write_turnout_csv,
    write_votes_csv,
)
from ballotgrid.sinks.datasets import write_lines, write_table
from ballotgrid.sinks.timestamps import write_timestamps
from ballotgrid.sources.count_files import (
    FOLDER_KEY,
    LINE_KEY,
    TALLY_FILE,
    TIMESTAMP_FILES,
    TURNOUT_FILE,
    CountFiles,
    explode_contest_slugs,
    filter_csv_files,
    list_folder_files,
    list_count_files,
    list_folders,
)
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import (
    frees_scratch,
    materialize_lookup,
    resolve_output_folder,
    run_concurrently,
)

FOLDER = "count_files"
EXPORT_FOLDER = "export"


def read_tally_files(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Unpivot all wide votes CSVs, each using its own header, into one long table. Malformed lines are quarantined."""
    lines = Tables.of(spark, data).file_lines
    out = resolve_output_folder(spark, out_dir)
    files = CountFiles(
        lines, filter_csv_files(list_count_files(lines), TALLY_FILE), FOLDER_KEY
    )
    write_table(files.unsound_lines(TALLY_FILE), f"{out}/{FOLDER}/unsound_tally_lines")
    tallies = files.tallies().withColumn("site", site_key())
    return tallies.select(
        *LINE_KEY, *FOLDER_KEY, "station", "site", "party", "party_ord", "votes"
    )


def read_turnout_files(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Read all turnout CSVs into typed rows, keyed by path and codes. Malformed lines are quarantined.

    `dept` and `contest` are null when the folder name is not recognized.
    """
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    turnout_files = (
        filter_csv_files(list_count_files(tables.file_lines), TURNOUT_FILE)
        .join(get_department_slugs(tables.areas), "dept_slug", "left")
        .join(explode_contest_slugs(tables.contests), "contest_slug", "left")
    )
    files = CountFiles(tables.file_lines, turnout_files, RACE_KEY)
    write_table(
        files.unsound_lines(TURNOUT_FILE), f"{out}/{FOLDER}/unsound_turnout_lines"
    )
    key_cols = [site_key().alias("site"), municipality_code().alias("municipality")]
    return files.turnout().select(
        *LINE_KEY,
        "round_no",
        "dept",
        "contest",
        *key_cols,
        *ADMIN_COLUMNS,
        *COUNT_COLUMNS,
    )


def contest_folders(spark: SparkSession, data: Data) -> DataFrame:
    """Return the folder to read for each batch, department and contest, or flag it as incomplete or missing."""
    tables = Tables.of(spark, data)
    files = list_count_files(tables.file_lines)
    key_cols = ["batch", "round_no", "dept", "contest"]
    departments = get_department_slugs(tables.areas)
    batches = files.select("batch", "round_no").distinct()
    expected = cross_join_dimension(
        cross_join_dimension(batches, departments, "dept"), tables.contests, "contest"
    )

    candidates = (
        list_folders(files)
        .join(departments, "dept_slug")
        .join(explode_contest_slugs(tables.contests), "contest_slug")
    )
    selected_folders = deduplicate_by_priority(
        candidates, key_cols, [~col("is_complete"), "spelling"]
    )
    return expected.join(selected_folders, key_cols, "left").selectExpr(
        *key_cols,
        "CASE is_complete WHEN true THEN 'complete' WHEN false THEN 'incomplete' ELSE 'missing' END AS status",
        "if(is_complete, contest_slug, NULL) AS contest_slug",
        "if(is_complete, turnout_file.later_lines, NULL) AS turnout_lines",
        "if(is_complete, tally_file.later_lines, NULL) AS tally_lines",
    )


@frees_scratch
def results_from_csv_folders(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Compute and write the first-round winner of each scope, using the complete folders of all batches."""
    tables = Tables.of(spark, data)
    out = f"{resolve_output_folder(spark, out_dir)}/{FOLDER}/first_round"
    folders = _list_round_folders(tables, FIRST_ROUND).where("is_complete")
    folders = folders.join(
        explode_contest_slugs(tables.contests).where("spelling = 0"), "contest_slug"
    )
    files = CountFiles(tables.file_lines, list_folder_files(folders), RACE_KEY)

    def write_summaries() -> DataFrame:
        sites = join_site_turnout(
            files.turnout(),
            compute_site_standings(files.tallies(), files.party_columns()),
        )
        summaries = summarize_scopes(with_scope(sites, tables.contests)).select(
            "contest",
            "dept",
            "scope",
            "sites",
            "valid_votes",
            "cast_votes",
            "registered",
            "winner",
            "winner_share",
        )
        return write_table(summaries, f"{out}/summaries")

    return run_concurrently(
        spark,
        write_summaries,
        lambda: write_table(files.unsound_lines(), f"{out}/unsound_lines"),
    )[0]


@frees_scratch
def runoff_from_csv_folders(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Aggregate and write runoff votes per department and candidate, accepting either governor folder slug.

    Department directories with no complete governor folder or no party columns are reported under `problems`.
    """
    tables = Tables.of(spark, data)
    out = f"{resolve_output_folder(spark, out_dir)}/{FOLDER}/runoff"
    dir_key = ["batch", "dept"]
    slug_rank = array_position(lit(list(GOVERNOR_SLUGS)), col("contest_slug"))
    candidates = _list_round_folders(tables, RUNOFF).where(
        col("is_complete") & (slug_rank > 0)
    )
    files = CountFiles(
        tables.file_lines,
        list_folder_files(deduplicate_by_priority(candidates, dir_key, [slug_rank])),
        dir_key,
    )

    tallies = files.tallies().unionByName(
        files.party_columns(), allowMissingColumns=True
    )
    parties = explode_ranking(
        compute_standings(party_votes(tallies, ["dept"]), ["dept"]),
        "dept",
        "valid_votes",
    )
    turnout = files.turnout().groupBy("dept").agg(*totals("cast_votes", "registered"))
    results = (
        parties.join(turnout, "dept", "left")
        .fillna(0, ["cast_votes", "registered"])
        .withColumn("share", round_share("votes", "valid_votes"))
        .select(
            "dept", "party", "votes", "share", "party_rank", "cast_votes", "registered"
        )
    )

    problems = (
        _list_department_files(tables, RUNOFF)
        .select(*dir_key)
        .distinct()
        .join(files.party_columns(), dir_key, "left_anti")
        .join(
            files.listing()
            .selectExpr(*dir_key, "'no_party_columns' AS reason")
            .distinct(),
            dir_key,
            "left",
        )
        .fillna({"reason": "no_complete_folder"})
    )
    return run_concurrently(
        spark,
        lambda: write_table(results, f"{out}/totals"),
        lambda: write_table(problems, f"{out}/problems"),
        lambda: write_table(files.unsound_lines(), f"{out}/unsound_lines"),
    )[0]


def round_freshness(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish each department's last-updated timestamp. A round's timestamp is the latest across its departments."""
    timestamps = materialize_lookup(get_department_timestamps(Tables.of(spark, data)))
    out = resolve_output_folder(spark, out_dir)
    write_timestamps(timestamps, f"{out}/{FOLDER}/timestamps")
    freshness = timestamps.withColumn(
        "round_published_at", F.max("published_at").over(Window.partitionBy("round_no"))
    )
    display_cols = {
        "date_text": date_text("round_published_at"),
        "time_text": time_text("round_published_at"),
    }
    return freshness.withColumns(display_cols)


def runoff_freshness(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Select and publish each runoff department's timestamp by file priority rather than recency.

    Department-level files take precedence over round-level files, and the first non-blank value is used.
    """
    timestamps = materialize_lookup(select_runoff_timestamps(Tables.of(spark, data)))
    out = resolve_output_folder(spark, out_dir)
    timestamp_lines = timestamps.dropna(subset=["priority"]).withColumnRenamed(
        "stamp_text", "value"
    )
    write_lines(timestamp_lines, f"{out}/{FOLDER}/runoff/timestamps", ["batch", "dept"])
    return timestamps


def get_department_timestamps(tables: Tables) -> DataFrame:
    """Return the latest time in the timestamp files per round and department, omitting those without one."""
    return (
        _list_department_files(tables)
        .where((col("depth") == 1) & (col("file_name") == TIMESTAMP_FILES[0]))
        .groupBy("round_no", "dept")
        .agg(F.max(parse_time("first_line")).alias("published_at"))
        .where(col("published_at").isNotNull())
    )


def select_runoff_timestamps(tables: Tables) -> DataFrame:
    """Return the `priority`, text and time of the top-priority timestamp file per batch and runoff department."""
    files = materialize_lookup(
        filter_by_round(list_count_files(tables.file_lines), RUNOFF)
    )
    department_files = files.join(get_department_slugs(tables.areas), "dept_slug")
    directories = department_files.select("batch", "dept", "dept_slug").distinct()

    name_rank = array_position(lit(TIMESTAMP_FILES), col("file_name"))
    timestamps = files.where((col("depth") <= 1) & (name_rank > 0)).select(
        "batch",
        expr("coalesce(dept_slug, '') AS owner"),
        (name_rank + (1 - col("depth")) * len(TIMESTAMP_FILES))
        .cast("int")
        .alias("priority"),
        strip_space("first_line").alias("stamp_text"),
    )
    lookup_keys = directories.selectExpr(
        "batch", "dept", "explode(array(dept_slug, '')) AS owner"
    )
    candidates = lookup_keys.join(
        timestamps.where("stamp_text <> ''"), ["batch", "owner"]
    ).drop("owner")
    selected = deduplicate_by_priority(candidates, ["batch", "dept"], ["priority"])

    result = (
        directories.drop("dept_slug")
        .join(selected, ["batch", "dept"], "left")
        .fillna({"stamp_text": ""})
    )
    return result.withColumn("published_at", parse_time("stamp_text"))


@frees_scratch
def export_contest_csv(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Export votes and turnout as sorted CSV datasets per race, and return the votes read back from the export."""
    tables = Tables.of(spark, data)
    out = f"{resolve_output_folder(spark, out_dir)}/{EXPORT_FOLDER}"

    def export_votes() -> DataFrame:
        race_parties = party_columns(tables.tallies)
        write_votes_csv(tables.turnout, tables.tallies, race_parties, f"{out}/votes")
        return read_votes_csv(spark, f"{out}/votes", race_parties)

    return run_concurrently(
        spark, export_votes, lambda: write_turnout_csv(tables.turnout, f"{out}/turnout")
    )[0]


def _list_department_files(tables: Tables, round_no: int | None = None) -> DataFrame:
    files = list_count_files(tables.file_lines).join(
        get_department_slugs(tables.areas), "dept_slug"
    )
    return files if round_no is None else filter_by_round(files, round_no)


def _list_round_folders(tables: Tables, round_no: int) -> DataFrame:
    folders = list_folders(
        filter_by_round(list_count_files(tables.file_lines), round_no)
    )
    return folders.join(get_department_slugs(tables.areas), "dept_slug")
