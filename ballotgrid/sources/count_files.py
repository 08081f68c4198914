"""Read vote count files landed at `counts/<batch>/<round_no>/<department>/<contest>/<file>`.

Each contest *folder* holds one race as two CSVs: turnout and votes. A line is valid if it has as
many cells as its header and all its code columns are integers.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    expr,
    inline,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    split,
    struct,
    substring_index,
    when,
)

from ballotgrid.functions.columns import evaluate_once
from ballotgrid.model import ADMIN_HEADERS, STATION_HEADERS
from ballotgrid.operators.salting import SaltedTable
from ballotgrid.sources.delimited import list_files, split_cells, split_lines
from ballotgrid.sources.layout import HeaderLayout, option_count

ROOT = "counts/"
TURNOUT_FILE = "participacion.csv"
TALLY_FILE = "validos.csv"
# Files whose first line is the publication timestamp, in order of preference.
TIMESTAMP_FILES = ["timestamp", "timestamp.txt"]

FOLDER_KEY = ["batch", "round_no", "dept_slug", "contest_slug"]
LINE_KEY = ["file_path", "line_no"]

_SEPARATOR = ","
_CODE_HEADERS = [header for header in ADMIN_HEADERS if header.startswith("Codigo")]
# Both layouts start with the admin columns, so either can read those columns from both file types.
_TURNOUT_LAYOUT = HeaderLayout(STATION_HEADERS)
_TALLY_LAYOUT = HeaderLayout(ADMIN_HEADERS)


def list_count_files(file_lines: DataFrame) -> DataFrame:
    """List the count files with their parsed path components and `first_line`.

    `depth` is 0 for a file in a round directory, 1 in a department directory and 2 in a contest folder.
    """
    return (
        list_files(file_lines.where(col("file_path").startswith(ROOT)))
        .withColumn("pieces", evaluate_once(split("file_path", "/")))
        .withColumn("depth", size("pieces") - 4)
        .selectExpr(
            "*",
            "get(pieces, 1) AS batch",
            "try_cast(get(pieces, 2) AS int) AS round_no",
            "if(depth >= 1, pieces[3], NULL) AS dept_slug",
            "if(depth >= 2, pieces[4], NULL) AS contest_slug",
            "element_at(pieces, -1) AS file_name",
        )
        .where("depth >= 0 AND round_no IS NOT NULL")
        .drop("pieces")
    )


def _is_csv(*file_names: str) -> Column:
    return (col("depth") == 2) & col("file_name").isin(*file_names)


def filter_csv_files(files: DataFrame, file_name: str) -> DataFrame:
    """Return the CSVs named `file_name` (turnout or votes) from all contest folders."""
    return files.where(_is_csv(file_name))


def list_folders(files: DataFrame) -> DataFrame:
    """List the folders that contain a CSV, with `turnout_file` and `tally_file` (null if missing) and `is_complete`."""

    def get_file_metadata(file_name: str) -> Column:
        metadata = struct("file_path", "file_name", "first_line", "later_lines")
        return F.max(when(col("file_name") == file_name, metadata))

    return (
        files.where(_is_csv(TURNOUT_FILE, TALLY_FILE))
        .groupBy(*FOLDER_KEY)
        .agg(
            get_file_metadata(TURNOUT_FILE).alias("turnout_file"),
            get_file_metadata(TALLY_FILE).alias("tally_file"),
        )
        .withColumn(
            "is_complete", expr("turnout_file IS NOT NULL AND tally_file IS NOT NULL")
        )
    )


def list_folder_files(folders: DataFrame) -> DataFrame:
    """Explode complete folders into one row per CSV, keeping the other folder columns."""
    return folders.select("*", inline(array("turnout_file", "tally_file"))).drop(
        "turnout_file", "tally_file"
    )


def explode_contest_slugs(contests: DataFrame) -> DataFrame:
    """Return one row per `contest` and folder slug. `spelling` is 0 for the preferred slug."""
    slugs = posexplode(array_distinct(array_compact(array("slug", "alt_slug"))))
    return contests.select("contest", slugs.alias("spelling", "contest_slug"))


class CountFiles:
    """Reader for selected count CSVs. Parsed rows include the file's `passthrough_cols`, path and line number."""

    def __init__(
        self, file_lines: DataFrame, files: DataFrame, passthrough_cols: list[str]
    ):
        is_tally = col("file_name") == TALLY_FILE
        layout = when(is_tally, _TALLY_LAYOUT.of("header")).otherwise(
            _TURNOUT_LAYOUT.of("header")
        )
        files_with_header = files.withColumn(
            "header", split_cells("first_line", _SEPARATOR)
        )
        metadata_cols = {"layout": layout, "row_count": col("later_lines")}
        file_metadata = files_with_header.withColumns(metadata_cols).select(
            "file_path", "file_name", *passthrough_cols, *metadata_cols
        )
        self._headers = SaltedTable(file_metadata, ["file_path"])
        self._files = self._headers.rows
        self._lines = file_lines.where(col("file_path").startswith(ROOT))
        self._keep = passthrough_cols

    def listing(self) -> DataFrame:
        """Return one row per selected file."""
        return self._files.drop("layout")

    def turnout(self) -> DataFrame:
        """Parse the valid lines of the turnout files into typed station rows."""
        return self._sound_lines(TURNOUT_FILE).select(
            *LINE_KEY, *self._keep, *_TURNOUT_LAYOUT.station_columns()
        )

    def tallies(self, every_line: bool = False) -> DataFrame:
        """Unpivot the valid lines of the votes files to one row per party column. Empty cells become null.

        With `every_line`, each line of a file without party columns yields one row with a null party.
        """
        stations = self._sound_lines(TALLY_FILE).select(
            "*", *_TALLY_LAYOUT.station_columns()
        )
        votes = _explode_parties(stations, every_line).withColumn(
            "votes", option_count(col("option"))
        )
        return votes.select(
            *LINE_KEY,
            *self._keep,
            "station",
            "locality",
            "site_no",
            "party",
            "party_ord",
            "votes"
        )

    def party_columns(self) -> DataFrame:
        """Return the parties in the headers of the votes files, including files with no data lines."""
        headers = self._files.where(col("file_name") == TALLY_FILE)
        return _explode_parties(headers).select(
            "file_path", *self._keep, "party", "party_ord"
        )

    def unsound_lines(self, *file_names: str) -> DataFrame:
        """Return the lines rejected by `turnout` and `tallies`, with their raw text and a `reason`."""
        validated_df = self._headed_lines(
            *(file_names or (TURNOUT_FILE, TALLY_FILE))
        ).withColumn("reason", _rejection_reason())
        return validated_df.where(col("reason").isNotNull()).select(
            *LINE_KEY, "line_text", "reason"
        )

    def _headed_lines(self, *file_names: str) -> DataFrame:
        lines = self._lines.where(
            substring_index("file_path", "/", -1).isin(*file_names)
        )
        return self._headers.join_to(split_lines(lines, _SEPARATOR))

    def _sound_lines(self, file_name: str) -> DataFrame:
        return self._headed_lines(file_name).where(_rejection_reason().isNull())


def _rejection_reason() -> Column:
    matches_header_width = size("cells").eqNullSafe(col("layout.width"))
    has_invalid_code = reduce(
        or_, (_TALLY_LAYOUT.number(header).isNull() for header in _CODE_HEADERS)
    )
    return when(~matches_header_width, "wrong_cell_count").when(
        has_invalid_code, "bad_code"
    )


def _explode_parties(df: DataFrame, outer: bool = False) -> DataFrame:
    explode_fn = posexplode_outer if outer else posexplode
    exploded_df = df.select(
        "*", explode_fn("layout.options").alias("party_ord", "option")
    )
    return exploded_df.withColumn("party", nullif(col("option.name"), lit("")))
