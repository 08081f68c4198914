"""Parse workbook rows into station records.

A sheet holds one contest as stacked *blocks*, because parties differ between municipalities. A row
that starts with the station header begins a block, and its K non-empty cells name the block's first
K columns. A block with duplicate column names is *void*, because its values are ambiguous.

Each window partition covers at most one sheet, which is no larger than the single value it was unpacked from.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    flatten,
    get,
    inline,
    last,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ballotgrid.functions.columns import record
from ballotgrid.functions.keys import municipality_code, site_key
from ballotgrid.functions.numbers import coalesce_zero, totals
from ballotgrid.functions.text import slug
from ballotgrid.model import ADMIN_COLUMNS, COUNT_COLUMNS, STATION_HEADERS
from ballotgrid.sources.downloads import DOWNLOAD_COLUMNS
from ballotgrid.sources.layout import HeaderLayout, option_count, with_numbers

# The first cell of a header row, and the columns that are neither station data nor parties.
FIRST_HEADER = "CodigoMesa"
IGNORED_HEADERS = [
    "CodigoDepartamento",
    "NombreDepartamento",
    "Descripcion",
    "CodigoPais",
    "NombrePais",
]

SHEET_KEY = ["download_id", "sheet_no"]
# Each workbook is a full snapshot of its feed's vote count, so there is one current sheet per key.
FEED_CONTEST_KEY = ["feed_id", "round_no", "dept", "contest_slug"]

_LAYOUT = HeaderLayout([*STATION_HEADERS, *IGNORED_HEADERS])
_SHEET_VERSION_COLUMNS = [
    "received_at",
    "download_id",
    "sheet_no",
    "published_at",
    "parties",
]


def _first_cell() -> Column:
    return when(get("columns", 0) == 0, get("texts", 0))


def _with_header(sheet_rows: DataFrame) -> DataFrame:
    """Add a `header` struct, which is null except on each block's header row."""
    is_void = size(array_distinct("names")) < size("names")
    header = record(
        {"header_row": "row_no", "is_void": is_void, "layout": _LAYOUT.of("names")}
    )
    with_names = sheet_rows.withColumn(
        "names", when(_first_cell() == FIRST_HEADER, col("texts"))
    )
    return with_names.withColumn("header", when(col("names").isNotNull(), header)).drop(
        "names"
    )


def segment_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Forward-fill each block's `header_row`, `is_void` and `layout` onto its rows, and add an `is_station` flag.

    `cells` holds the row's texts by column position. Gaps are filled with nulls only up to the header's width.
    """
    running_window = (
        Window.partitionBy(*SHEET_KEY)
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_station = "row_no > block.header_row AND NOT block.is_void AND get(columns, 0) <=> 0 AS is_station"
    dense_cells = "transform(sequence(0, block.layout.width - 1), at -> get(texts, int(array_position(columns, at)) - 1))"
    cells = f"if(try_element_at(columns, -1) = size(columns) - 1, texts, {dense_cells}) AS cells"
    return (
        _with_header(sheet_rows)
        .withColumn("block", last("header", ignorenulls=True).over(running_window))
        .where(col("block").isNotNull())
        .selectExpr(*sheet_rows.columns, "block.*", is_station, cells)
    )


def summarize_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per sheet or unreadable download, with its number of `blocks` and its `void_rows`.

    `parties` lists the sheet's party columns in first-seen order, which is used to align its blocks.
    """
    valid_header = when(
        ~col("header.is_void"),
        struct("row_no", col("header.layout.options.name").alias("names")),
    )
    return (
        _with_header(
            sheet_rows.where((col("row_no") == 0) | (_first_cell() == FIRST_HEADER))
        )
        .groupBy(*DOWNLOAD_COLUMNS, "published_at", "status", "sheet_no", "sheet_name")
        .agg(
            count("header").alias("blocks"),
            collect_list(when(col("header.is_void"), col("row_no"))).alias("void_rows"),
            array_distinct(
                flatten(sort_array(collect_list(valid_header))["names"])
            ).alias("parties"),
        )
        .withColumn("contest_slug", slug("sheet_name"))
    )


def find_sheet_errors(sheets: DataFrame) -> DataFrame:
    """Return the unreadable downloads, headerless sheets and void blocks, each with its `reason`."""
    reason = expr(
        "CASE WHEN status <> 'ok' THEN status WHEN blocks = 0 THEN 'no_header' ELSE 'void_block' END"
    )
    invalid_sheets = sheets.where("blocks = 0 OR size(void_rows) > 0")
    return invalid_sheets.select(
        *DOWNLOAD_COLUMNS,
        "sheet_no",
        "sheet_name",
        explode_outer("void_rows").alias("row_no"),
        reason.alias("reason"),
    )


def _select_latest_sheet(
    sheets: DataFrame, version_count: Column, *extra_cols: str
) -> DataFrame:
    latest_version = F.max(struct(*_SHEET_VERSION_COLUMNS, *extra_cols)).alias("last")
    latest_sheets = sheets.groupBy(*FEED_CONTEST_KEY).agg(
        latest_version, version_count.alias("versions")
    )
    return latest_sheets.select(*FEED_CONTEST_KEY, "last.*", "versions")


def get_current_sheets(sheets: DataFrame) -> DataFrame:
    """Return the latest sheet that has a header for each feed and contest, with the number of `versions` received."""
    return _select_latest_sheet(
        sheets.where("blocks > 0"), count_distinct("download_id")
    )


def merge_current_sheets(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two `get_current_sheets` results, returning the latest sheet for each key in `incoming`.

    `is_new` is true when that sheet comes from `incoming` rather than `existing`.
    """
    matched = existing.join(incoming, FEED_CONTEST_KEY, "left_semi").withColumn(
        "is_new", lit(False)
    )
    return _select_latest_sheet(
        matched.unionByName(incoming.withColumn("is_new", lit(True))),
        F.sum("versions"),
        "is_new",
    )


def extract_station_records(
    sheet_rows: DataFrame, current_sheets: DataFrame
) -> DataFrame:
    """Parse the station rows of `current_sheets` into typed admin columns, counts and `party_votes`."""

    def build_party_vote(option: Column) -> Column:
        party_ord = array_position("parties", option["name"]).cast("int") - 1
        return record(
            {
                "party": option["name"],
                "party_ord": party_ord,
                "votes": option_count(option),
            }
        )

    current_rows = sheet_rows.select(*SHEET_KEY, "row_no", "columns", "texts").join(
        current_sheets, SHEET_KEY
    )
    stations = with_numbers(segment_sheets(current_rows).where("is_station"))
    party_votes = transform("layout.options", build_party_vote).alias("party_votes")
    return stations.select(
        *FEED_CONTEST_KEY,
        "download_id",
        "row_no",
        "published_at",
        *_LAYOUT.station_columns(),
        party_votes,
    )


def extract_turnout(records: DataFrame) -> DataFrame:
    """Select the turnout columns from station records, adding site and municipality keys."""
    key_cols = [site_key().alias("site"), municipality_code().alias("municipality")]
    return records.select(
        *FEED_CONTEST_KEY,
        "download_id",
        "row_no",
        "published_at",
        *key_cols,
        *ADMIN_COLUMNS,
        *COUNT_COLUMNS,
    )


def extract_tallies(records: DataFrame) -> DataFrame:
    """Explode station records into one row of votes per party column in each record's block."""
    location_cols = ["station", "locality", "site_no"]
    return records.select(
        *FEED_CONTEST_KEY,
        "download_id",
        "row_no",
        *location_cols,
        inline("party_votes"),
    )


def describe_blocks(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per block with its position, width and counts of parties, station rows and votes.

    `new_parties` counts the parties that do not appear in any earlier block of the sheet.
    """
    zero = lit(0).cast("bigint")
    row_votes = aggregate(
        "layout.options",
        zero,
        lambda acc, option: acc + coalesce_zero(option_count(option)),
    )
    blocks = (
        with_numbers(
            segment_sheets(sheet_rows.select(*SHEET_KEY, "row_no", "columns", "texts"))
        )
        .withColumn("votes", when(col("is_station"), row_votes))
        .withColumn("layout", when(col("row_no") == col("header_row"), col("layout")))
        .groupBy(*SHEET_KEY, "header_row", "is_void")
        .agg(
            F.max("layout").alias("layout"),
            count_if("is_station").alias("station_rows"),
            *totals("votes"),
        )
        .withColumn(
            "block_no",
            row_number().over(Window.partitionBy(*SHEET_KEY).orderBy("header_row")),
        )
        .withColumn("width", col("layout.width"))
    )
    block_cols = [*SHEET_KEY, "block_no", "header_row", "width", "is_void"]
    is_new_party = col("block_no") == F.min("block_no").over(
        Window.partitionBy(*SHEET_KEY, "party")
    )
    return (
        blocks.withColumn("party", explode_outer(array_distinct("layout.options.name")))
        .withColumn("new_party", when(is_new_party, col("party")))
        .groupBy(*block_cols, "station_rows", "votes")
        .agg(
            count("party").cast("int").alias("parties"),
            count("new_party").cast("int").alias("new_parties"),
        )
        .select(*block_cols, "parties", "new_parties", "station_rows", "votes")
    )
