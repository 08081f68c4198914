"""Export the vote count as CSV datasets partitioned by race, in the wide format of the source files.

Rows are range-partitioned and sorted, so a large race is split into sequentially numbered part
files in administrative order. Every part file starts with the header for its race.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    transform,
    when,
)

from ballotgrid.functions.columns import ColumnOrName, collect_in_order, to_column
from ballotgrid.model import (
    ADMIN_COLUMNS,
    ADMIN_HEADERS,
    RACE_KEY,
    STATION_KEY,
    STATION_HEADERS,
)
from ballotgrid.operators.ballots import Ballots
from ballotgrid.operators.numbering import add_line_numbers, row_index_in_partition
from ballotgrid.operators.turnout import admin_sort_key, admin_sort_order
from ballotgrid.operators.votes import party_votes
from ballotgrid.sinks.datasets import repartition_for_write, replacing
from ballotgrid.workspace import materialize_lookup, materialize

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def party_columns(tallies: DataFrame) -> Ballots:
    """Return the `parties` of each race that has tallies, in column order."""
    race_parties = party_votes(tallies, RACE_KEY)
    parties = array_compact(collect_in_order("party", "party_ord"))
    races = materialize_lookup(
        race_parties.groupBy(*RACE_KEY).agg(parties.alias("parties"))
    )
    return Ballots(
        races, races.selectExpr("coalesce(max(size(parties)), 0)").first()[0]
    )


def write_turnout_csv(turnout: DataFrame, path: str) -> None:
    """Write all turnout rows with the source headers, overwriting only the race partitions being written."""
    header_aliases = [f"{name} AS {header}" for header, name in STATION_HEADERS.items()]
    lines = repartition_for_write(turnout, RACE_KEY, admin_sort_order()).selectExpr(
        *RACE_KEY, *header_aliases
    )
    replacing(lines, RACE_KEY, keep_others=True).csv(path, header=True, **_CSV_OPTIONS)


def write_votes_csv(
    turnout: DataFrame, tallies: DataFrame, ballots: Ballots, path: str
) -> None:
    """Write one line per station with turnout and one column per party, overwriting only the races being written.

    Each race has different columns, so lines are formatted as text to write all races in a single job.
    """
    stations = turnout.groupBy(*STATION_KEY).agg(F.min(admin_sort_key()).alias("first"))
    stations = stations.select(
        *STATION_KEY, *(f"first.{name}" for name in ADMIN_COLUMNS if name != "station")
    )
    cells_sql = "cast(slice(coalesce(votes, array_repeat(NULL, size(parties))), 1, size(parties)) AS array<string>)"
    admin_header = lit(",".join(ADMIN_HEADERS))
    races = ballots.races.withColumn(
        "header", concat_ws(",", admin_header, transform("parties", _format_text_cell))
    )
    # Materialize because range partitioning reads its input twice.
    lines = materialize(
        stations.join(
            ballots.pivot(tallies, STATION_KEY, votes="sum"), STATION_KEY, "left"
        )
        .join(races, RACE_KEY, "left")
        .withColumn(
            "votes",
            expr(f"if(size(parties) > 0, array_join({cells_sql}, ',', ''), NULL)"),
        )
        .select(
            *RACE_KEY,
            *ADMIN_COLUMNS,
            "votes",
            coalesce("header", admin_header).alias("header"),
        )
    )

    # Find races without tallies by their null votes. Parquet statistics let the scan skip the other rows.
    default_headers = (
        lines.where("votes IS NULL")
        .select(*RACE_KEY)
        .distinct()
        .withColumn("header", admin_header)
    )
    headers = (
        races.drop("parties")
        .unionByName(default_headers)
        .groupBy(*RACE_KEY)
        .agg(F.max("header").alias("header"))
    )

    # Start each race with a placeholder row (null station) so that races without data still get a header.
    is_data_row = col("station").isNotNull()
    output_df = lines.dropna(subset=RACE_KEY).unionByName(
        headers, allowMissingColumns=True
    )
    output_df = repartition_for_write(
        output_df, RACE_KEY, [is_data_row, *admin_sort_order()]
    )

    admin_cells = [
        (_format_text_cell if name.endswith("_name") else _format_number_cell)(name)
        for name in ADMIN_COLUMNS
    ]
    needs_header = (row_index_in_partition() == 0) | ~is_data_row
    text = concat_ws(
        "\n",
        when(needs_header, col("header")),
        when(is_data_row, concat_ws(",", *admin_cells, "votes")),
    )
    writer = replacing(
        output_df.select(*RACE_KEY, text.alias("value")), RACE_KEY, keep_others=True
    )
    writer.option("maxRecordsPerFile", 0).text(path)


def read_votes_csv(spark: SparkSession, path: str, ballots: Ballots) -> DataFrame:
    """Read exported votes in long format, with each line's `station_rank` and each party's `column_rank`.

    `ballots`, as used for the export, supplies only each race's column count. Party names come from the CSV headers.
    """
    vote_cols = [f"votes_{slot}" for slot in range(ballots.width)]
    schema = ", ".join(
        f"{name} {'int' if name == 'round_no' else 'string'}"
        for name in ADMIN_COLUMNS + vote_cols + RACE_KEY
    )
    raw_df = spark.read.csv(path, schema, multiLine=True, **_CSV_OPTIONS)
    is_header = col("station").isin(*ADMIN_HEADERS)
    party_cells = array(*vote_cols)
    parsed_df = raw_df.where(col("station").isNotNull()).select(
        *RACE_KEY,
        expr("nullif(site_name, '') AS site_name"),
        when(~is_header, expr("int(split_part(_metadata.file_name, '-', 2))")).alias(
            "part"
        ),
        when(~is_header, col("station").cast("bigint")).alias("station"),
        when(~is_header, party_cells.cast("array<bigint>")).alias("cells"),
        when(is_header, party_cells).alias("names"),
    )
    lines = add_line_numbers(parsed_df, RACE_KEY, "part", header="names").join(
        ballots.races, RACE_KEY
    )
    cells = lines.selectExpr(
        "*", "posexplode(slice(names, 1, size(parties))) AS (slot, name)"
    )
    party_expr = "coalesce(name, '') AS party"
    rank_exprs = ["line_no AS station_rank", "slot + 1 AS column_rank"]
    return cells.selectExpr(
        *RACE_KEY,
        "station",
        party_expr,
        *rank_exprs,
        "site_name",
        "cells[slot] AS votes",
    )


def _format_number_cell(number: ColumnOrName) -> Column:
    return coalesce(to_column(number).cast("string"), lit(""))


def _format_text_cell(text: ColumnOrName) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(when(to_column(text).rlike('^$|[",\r\n]'), quoted), text, lit(""))
