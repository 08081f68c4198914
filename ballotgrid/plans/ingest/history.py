"""Historical election jobs: the catalog, archive status reports and results in long format."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    lower,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from ballotgrid.functions.keys import normalize_code
from ballotgrid.functions.numbers import totals
from ballotgrid.functions.text import normalize_name
from ballotgrid.model import FIRST_ROUND, MAYOR
from ballotgrid.operators.votes import (
    filter_by_round,
    party_votes,
    compute_standings,
    with_winner,
)
from ballotgrid.sinks.datasets import write_table
from ballotgrid.sources.archive import (
    MUNICIPAL_CATEGORY,
    PLACE_HEADERS,
    PLACE_LEVELS,
    TOTAL_OPTIONS,
    inspect_history_files,
    list_history_files,
    read_catalog,
    read_history,
)
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import (
    frees_scratch,
    materialize_lookup,
    resolve_output_folder,
    run_concurrently,
)

FOLDER = "history"
MAYORAL_SUBPROCESS = "Alcaldías"


def flatten_catalog(spark: SparkSession, data: Data) -> DataFrame:
    """Flatten the election catalog to one row per subprocess, with its ancestors' fields and storage names."""
    catalog = read_catalog(Tables.of(spark, data).base_docs)
    return catalog.withColumn(
        "is_municipal", col("category_name").eqNullSafe(MUNICIPAL_CATEGORY)
    )


def catalog_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Return a one-row archive summary with counts of catalog entries, landed subprocesses and unlisted files."""
    tables = Tables.of(spark, data)
    file_counts = (
        list_history_files(tables.file_lines)
        .groupBy("subprocess_id")
        .agg(count("*").alias("files"))
    )
    catalog = read_catalog(tables.base_docs).withColumn("is_listed", lit(True))
    return catalog.join(file_counts, "subprocess_id", "full").selectExpr(
        "count(DISTINCT category_id) AS categories",
        "count(DISTINCT process_id) AS processes",
        "count(subprocess_id) FILTER (WHERE is_listed) AS subprocesses",
        "count(files) FILTER (WHERE is_listed) AS landed_subprocesses",
        "coalesce(sum(files) FILTER (WHERE is_listed IS NULL), 0) AS unlisted_files",
    )


def history_file_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report whether each history file is loadable, along with its geographic granularity."""
    tables = Tables.of(spark, data)
    subprocess_names = read_catalog(tables.base_docs).select(
        "subprocess_id", "subprocess_name"
    )
    code_headers = F.filter(
        "header", lambda name: name.isin([f"Codigo {level}" for level in PLACE_LEVELS])
    )
    levels = array_join(
        transform(code_headers, lambda name: lower(substring_index(name, " ", -1))),
        ", ",
    )
    detail_cols = {
        "levels": levels,
        "option_columns": size("layout.options"),
        "data_lines": col("data_lines"),
    }
    return (
        inspect_history_files(tables.file_lines)
        .join(subprocess_names, "subprocess_id", "left")
        .select(
            "file_path",
            "subprocess_id",
            "subprocess_name",
            "status",
            *(
                when(col("is_loadable"), value).alias(name)
                for name, value in detail_cols.items()
            ),
        )
    )


@frees_scratch
def history_long(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    category: str = MUNICIPAL_CATEGORY,
) -> DataFrame:
    """Unpivot one category's result files, whose schemas vary, into a single long table.

    The output is partitioned by year and subprocess, and a rerun overwrites only the partitions it writes.
    Invalid and missing files are reported without failing the job.
    """
    tables = Tables.of(spark, data)
    out = f"{resolve_output_folder(spark, out_dir)}/{FOLDER}"
    partition_cols = ["election_year", "subprocess"]
    subprocesses = read_catalog(tables.base_docs).where(
        col("category_name") == category
    )
    subprocesses = subprocesses.selectExpr(
        "subprocess_id", "election_year", "file_name AS subprocess"
    )
    files = subprocesses.join(
        inspect_history_files(tables.file_lines), "subprocess_id", "left"
    )
    files = materialize_lookup(
        files.fillna({"status": "missing", "is_loadable": False})
    )

    def write_results() -> DataFrame:
        loadable = files.where("is_loadable").select(
            *partition_cols, "file_path", "layout", "data_lines", "data_bytes"
        )
        results = read_history(tables.file_lines, loadable).where(
            col("column_no").isNotNull()
        )
        stored = write_table(
            results, f"{out}/results", partition_cols, keep_others=True
        )
        # Serialize partition keys so a missing year or name still matches. The catalog size bounds the collect().
        partition_key = to_json(
            array(*(coalesce(column, lit("")) for column in partition_cols))
        )
        return stored.where(
            partition_key.isin(
                [key for (key,) in loadable.select(partition_key).distinct().collect()]
            )
        )

    problems = files.where("NOT is_loadable").selectExpr(
        "subprocess_id", *partition_cols, "file_path", "status AS reason"
    )
    results, _ = run_concurrently(
        spark, write_results, lambda: write_table(problems, f"{out}/problems")
    )
    return results.select(
        *partition_cols,
        "file_path",
        "line_no",
        "column_no",
        *PLACE_HEADERS.values(),
        "opcion",
        "conteo",
    )


def history_winners(spark: SparkSession, data: Data) -> DataFrame:
    """Return the winner of each past election per municipality, from files of any granularity."""
    group_cols = ["subprocess_id", "municipality", "election_year"]
    votes = _read_historical_votes(Tables.of(spark, data), lit(True)).withColumn(
        "municipality", normalize_code("municipio")
    )
    winners = with_winner(
        compute_standings(
            party_votes(votes.where(col("municipality").isNotNull()), group_cols),
            group_cols,
        )
    )
    return winners.select(*group_cols, "valid_votes", "winner", "winner_share")


def history_party_trend(
    spark: SparkSession, data: Data, present_year: str = "2025"
) -> DataFrame:
    """Return mayoral votes per department and normalized party name across past and current elections."""
    tables = Tables.of(spark, data)
    election_key = ["dept", "election_year"]
    past_votes = _read_historical_votes(
        tables, col("subprocess_name") == MAYORAL_SUBPROCESS
    )
    past_votes = past_votes.select(
        normalize_code("departamento").alias("dept"), "election_year", "party", "votes"
    )
    current_votes = filter_by_round(tables.tallies, FIRST_ROUND, MAYOR).select(
        "dept", lit(present_year), "party", "votes"
    )
    elections = (
        past_votes.union(current_votes)
        .groupBy(*election_key, "party")
        .agg(*totals("votes"))
        .groupBy(*election_key, normalize_name("party").alias("party"))
        .agg(*totals("votes"))
        .where("dept IS NOT NULL AND votes > 0")
        .groupBy(*election_key)
        .agg(
            expr("map_from_entries(collect_list(struct(party, votes))) AS parties"),
            F.sum("votes").alias("total"),
        )
    )
    dept_window = Window.partitionBy("dept").orderBy("election_year")
    previous_election = lag(struct("election_year", "parties", "total")).over(
        dept_window
    )
    return (
        elections.withColumn("before", previous_election)
        .select("*", explode("parties").alias("party", "votes"))
        .selectExpr(
            *election_key,
            "party",
            "votes",
            "votes / total AS share",
            "before.election_year AS previous_year",
            "coalesce(before.parties[party], 0) / before.total AS previous_share",
        )
    )


def _read_historical_votes(tables: Tables, catalog_filter: Column) -> DataFrame:
    """Read the matching subprocesses' loadable files in long format. Total rows are kept with null party and votes."""
    catalog = (
        read_catalog(tables.base_docs)
        .where(catalog_filter)
        .select("subprocess_id", "election_year")
    )
    loadable = inspect_history_files(tables.file_lines).where("is_loadable")
    files = loadable.select(
        "subprocess_id", "file_path", "layout", "data_lines", "data_bytes"
    )
    is_party = ~col("opcion").isin(TOTAL_OPTIONS)
    return read_history(
        tables.file_lines, files.join(catalog, "subprocess_id")
    ).withColumns(
        {
            "party": when(is_party, col("opcion")),
            "party_ord": col("column_no"),
            "votes": when(is_party, col("conteo")),
        }
    )
