"""Read raw files from the landing zone on a shared file system as job input tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    replace,
    substr,
    timestamp_add,
    unix_seconds,
    url_decode,
)

from ballotgrid.files import SharedPath
from ballotgrid.operators.numbering import add_line_numbers
from ballotgrid.sources.published import read_text
from ballotgrid.workspace import materialize_lookup, create_empty_df

# For each response folder: a regex for relative file paths, and the column name and type of each capture group.
_RESPONSE_SPECS = {
    "downloads": (
        r"round_no=(\d{1,9})/dept=([^/]+)/feed_id=(\d{1,18})/(\d{1,18})(?:_(\d{8}T\d{6}))?(?:\.[^/]*)?",
        {
            "round_no": "int",
            "dept": "string",
            "feed_id": "bigint",
            "download_id": "bigint",
            "arrival": "string",
        },
    ),
    "geo_pages": (
        r"layer_year=(\d{1,9})/layer_name=([^/]+)/(\d{1,18})(?:\.[^/]*)?",
        {"layer_year": "int", "layer_name": "string", "page_id": "bigint"},
    ),
}


def read_landing_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the raw files under `root` into DataFrames keyed by table name.

    Supported folders are `counts`, `history`, `downloads`, `geo_pages` and `base_docs`.
    Use `list_unrecognized_files` to find the files that are skipped.
    """
    existing_folders = SharedPath(spark, root).names()
    readers = {
        "downloads": read_downloads,
        "geo_pages": read_geo_pages,
        "base_docs": read_base_docs,
    }
    tables = {
        name: reader(spark, f"{root}/{name}")
        for name, reader in readers.items()
        if name in existing_folders
    }
    if text_folders := [
        name for name in ("counts", "history") if name in existing_folders
    ]:
        tables["file_lines"] = read_lines(spark, root, *text_folders)
    return tables


def list_unrecognized_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the `file_path` of each file in a response folder that does not match the expected path pattern."""
    unrecognized_dfs = [create_empty_df(spark, "file_path string")]
    for name in _RESPONSE_SPECS.keys() & SharedPath(spark, root).names():
        unmatched = _read_response_files(spark, f"{root}/{name}", name).where(
            "NOT is_response"
        )
        unrecognized_dfs.append(unmatched.select(concat(lit(f"{name}/"), "file_path")))
    return reduce(DataFrame.union, unrecognized_dfs)


def _relative_path(spark: SparkSession, root: str) -> Column:
    # The file path is a URI, where "+" is literal. Escape it so url_decode does not turn it into a space.
    decoded = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return substr(decoded, lit(len(SharedPath(spark, root).qualified()) + 2))


def read_lines(spark: SparkSession, root: str, *folders: str) -> DataFrame:
    """Read all text files under `root`, or only its given `folders`, as `file_lines`. Large files are split across tasks."""
    paths = [f"{root}/{folder}" for folder in folders] or [root]
    lines = spark.read.text(paths, recursiveFileLookup=True).select(
        _relative_path(spark, root).alias("file_path"),
        "_metadata.file_block_start",
        "value",
    )
    numbered = add_line_numbers(lines, ["file_path"], "file_block_start")
    return numbered.selectExpr("file_path", "line_no", "value AS line_text")


def _read_response_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Return one row per file with an `is_response` flag, the keys parsed from its path, its `body` and `modified` time."""
    pattern, key_types = _RESPONSE_SPECS[kind]
    pattern, path = rf"^{pattern}\z", _relative_path(spark, root)
    return spark.read.load(root, "binaryFile", recursiveFileLookup=True).select(
        path.alias("file_path"),
        path.rlike(pattern).alias("is_response"),
        *(
            regexp_extract(path, pattern, group).try_cast(key_types[key]).alias(key)
            for group, key in enumerate(key_types, 1)
        ),
        col("content").cast("string").alias("body"),
        col("modificationTime").cast("timestamp_ntz").alias("modified"),
    )


def read_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Read `round_no=<n>/dept=<code>/feed_id=<n>/<download_id>[_<yyyyMMddTHHmmss>].json` files as `downloads`.

    `received_at` comes from the file name if present. Otherwise it is the file's modification time, but no earlier
    than that of the feed's downloads with lower IDs, so that copying a folder cannot change which one is the latest.
    """
    files = _read_response_files(spark, root, "downloads").where("is_response")
    filename_ts = expr("try_to_timestamp(concat(arrival, 'Z'), \"yyyyMMdd'T'HHmmssX\")")
    filename_ts = timestamp_add(
        "SECOND", unix_seconds(filename_ts), lit("1970-01-01").cast("timestamp_ntz")
    )
    feed_window = Window.partitionBy("round_no", "dept", "feed_id").orderBy(
        "download_id"
    )
    received_at = coalesce(
        filename_ts, F.max(coalesce(filename_ts, "modified")).over(feed_window)
    )
    arrival_times = materialize_lookup(
        files.select("file_path", received_at.alias("received_at"))
    )
    return files.join(arrival_times, "file_path").select(
        "download_id", "feed_id", "round_no", "dept", "received_at", "body"
    )


def read_geo_pages(spark: SparkSession, root: str) -> DataFrame:
    """Read map pages from `layer_year=<year>/layer_name=<name>/<page_id>.json` as `geo_pages`."""
    pages = _read_response_files(spark, root, "geo_pages").where("is_response")
    return pages.select("page_id", "layer_year", "layer_name", "body")


def read_base_docs(spark: SparkSession, root: str) -> DataFrame:
    """Read the catalog and boundary documents from `doc_kind=<kind>/<doc_name>.json` as `base_docs`."""
    documents = read_text(spark, root, "doc_kind string")
    return documents.selectExpr(
        "substring_index(_metadata.file_name, '.', 1) AS doc_name",
        "doc_kind",
        "value AS body",
    )
