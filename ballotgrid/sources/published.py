"""Read published documents back from their output folders."""

import json
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    inline,
    lit,
    map_values,
    map_zip_with,
    substr,
    xxhash64,
)

from ballotgrid.files import SharedPath
from ballotgrid.functions.columns import evaluate_once, record
from ballotgrid.functions.json import parse_json_strict, parse_json_map
from ballotgrid.functions.keys import extract_dept_code
from ballotgrid.model import SITE_FIELDS, SUMMARY_FIELDS
from ballotgrid.sources.bundles import to_share_list
from ballotgrid.workspace import create_empty_df

# Manifest of the part files in a document folder. Written last, so it also serves as a success marker.
INDEX_FILE = "_index.json"
# Document folders published for each round.
DOCUMENTS = ("sites", "shares", "departments", "municipalities")

_COUNT_FIELDS_DDL = "voto_valido bigint, voto_blanco bigint, voto_nulo bigint, voto_emitido bigint, habilitados bigint"
_SITE_SCHEMA = f"struct<municipio string, recinto string, {_COUNT_FIELDS_DDL}, validos double, ganador double, x double, y double>"
_SUMMARY_SCHEMA = (
    f"struct<nombre string, {_COUNT_FIELDS_DDL}, validos double, ganador double>"
)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a document folder was completely written."""
    return SharedPath(spark, f"{path}/{INDEX_FILE}").exists()


def list_parts(spark: SparkSession, path: str) -> list[dict[str, str]]:
    """List each part in a document folder as its relative `file` path and its partition values."""
    parts = []
    for uri in sorted(spark.read.text(path, recursiveFileLookup=True).inputFiles()):
        relative_path = unquote(uri).rpartition(f"/{path.rpartition('/')[2]}/")[2]
        partitions = (folder.partition("=") for folder in relative_path.split("/")[:-1])
        parts.append(
            {key: unquote(value) for key, _, value in partitions}
            | {"file": relative_path}
        )
    return parts


def read_text(
    spark: SparkSession, path: str, partition_schema: str, whole_files: bool = True
) -> DataFrame:
    """Read whole files or individual lines as `value`, with the partition columns in `partition_schema`."""
    schema = f"value string, {partition_schema}"
    if not any("=" in name for name in SharedPath(spark, path).names()):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).text(path, wholetext=whole_files)


def read_documents(
    spark: SparkSession, path: str, partition_col: str = "contest"
) -> DataFrame:
    """Read one row per document page under `path`, with `partition_col`, `page` and the text as `value`."""
    return read_text(spark, path, f"{partition_col} string, page bigint")


def read_keyed_json(documents: DataFrame, key_col: str, value_schema: str) -> DataFrame:
    """Explode the `{key: record}` JSON objects in `value` into one row of `key_col` and `record` per entry."""
    return documents.select(
        "*", explode(parse_json_map("value", value_schema)).alias(key_col, "record")
    ).drop("value")


def read_map_bundles(
    spark: SparkSession, folder: str, partition_col: str = "contest"
) -> DataFrame:
    """Join the published pages of site results and party shares into a `map_bundles` table."""
    sites = read_documents(spark, f"{folder}/sites", partition_col).withColumnRenamed(
        "value", "sites_json"
    )
    shares = read_documents(spark, f"{folder}/shares", partition_col).withColumnRenamed(
        "value", "shares_json"
    )
    bundles = shares.join(sites, [partition_col, "page"], "full")
    return bundles.select(
        xxhash64(partition_col, "page").alias("bundle_id"),
        partition_col,
        "sites_json",
        "shares_json",
    )


def read_site_records(
    spark: SparkSession, folder: str, partition_col: str = "contest"
) -> DataFrame:
    """Read a round's site records, mapping published field names back to internal column names."""
    return read_keyed_json(
        read_documents(spark, f"{folder}/sites", partition_col), "site", _SITE_SCHEMA
    ).select(partition_col, "site", *_site_columns())


def read_sites_with_shares(
    spark: SparkSession, folder: str, partition_col: str = "contest"
) -> DataFrame:
    """Read site records as in `read_site_records`, adding each site's `shares` array from the matching page."""
    pages = read_map_bundles(spark, folder, partition_col)
    site_map = map_zip_with(
        parse_json_map("sites_json", _SITE_SCHEMA),
        coalesce(_parse_share_maps("shares_json", "recintos"), create_map()),
        lambda site, site_record, shares: record(
            {"site": site, "record": site_record, "shares": to_share_list(shares)}
        ),
    )
    sites = pages.select(partition_col, inline(map_values(site_map))).where(
        "record IS NOT NULL"
    )
    return sites.select(partition_col, "site", *_site_columns(), "shares")


def read_scope_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `shares` array per `contest` and `scope`, deduplicated because every page of a contest repeats it."""
    pages = read_documents(spark, f"{folder}/shares")
    scopes = pages.select(
        "contest",
        explode(_parse_share_maps("value", "scopes")).alias("scope", "shares"),
    )
    return scopes.groupBy("contest", "scope").agg(
        F.max(to_share_list(col("shares"))).alias("shares")
    )


def read_summaries(spark: SparkSession, folder: str, *levels: str) -> DataFrame:
    """Read a round's summaries at `levels`, one row per `contest` and `scope`. Area name entries are skipped."""

    def read_level(level: str) -> DataFrame:
        areas = _read_areas(spark, folder, level, "map<string, string>")
        entries = areas.select(
            "scope",
            lit(level).alias("scope_level"),
            explode("record").alias("contest", "text"),
        )
        return entries.withColumn(
            "summary", evaluate_once(parse_json_strict("text", _SUMMARY_SCHEMA))
        )

    summaries = reduce(DataFrame.union, map(read_level, levels)).where(
        "summary.voto_valido IS NOT NULL"
    )
    summary_cols = [
        col("summary")[field].alias(name) for field, name in SUMMARY_FIELDS.items()
    ]
    return summaries.select(
        "contest",
        extract_dept_code("scope").alias("dept"),
        "scope",
        "scope_level",
        *summary_cols,
    )


def read_municipality_names(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `municipality` and its `municipality_name` from a round's summaries."""
    areas = _read_areas(
        spark, folder, "municipality", "struct<nombre_municipio string>"
    )
    return areas.selectExpr(
        "scope AS municipality", "record.nombre_municipio AS municipality_name"
    )


def find_document_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `file` in a round's `DOCUMENTS` that is indexed but missing, or not a JSON object, with a `reason`."""
    missing_paths = []
    for name in DOCUMENTS:
        indexed_parts = json.loads(
            SharedPath(spark, f"{folder}/{name}/{INDEX_FILE}").read_text()
        )["parts"]
        existing_files = {
            part["file"] for part in list_parts(spark, f"{folder}/{name}")
        }
        missing_paths += [
            f"{name}/{part['file']}"
            for part in indexed_parts
            if part["file"] not in existing_files
        ]
    missing_files = spark.createDataFrame(
        pa.table({"file": pa.array(missing_paths, pa.string())})
    )

    files = spark.read.load(
        [f"{folder}/{name}" for name in DOCUMENTS],
        "binaryFile",
        recursiveFileLookup=True,
    )
    malformed_files = files.where(
        parse_json_strict(col("content").cast("string"), "struct<>").isNull()
    )
    name = substr("path", lit(len(SharedPath(spark, folder).qualified()) + 2))
    return missing_files.withColumn("reason", lit("missing")).union(
        malformed_files.select(name, lit("not_object"))
    )


def _read_areas(spark: SparkSession, folder: str, level: str, schema: str) -> DataFrame:
    subfolder = {"department": "departments", "municipality": "municipalities"}[level]
    return read_keyed_json(
        spark.read.text(f"{folder}/{subfolder}", wholetext=True), "scope", schema
    )


def _parse_share_maps(json_col: str, field: str) -> Column:
    return parse_json_strict(
        json_col, f"struct<{field} map<string, map<string, double>>>"
    )[field]


def _site_columns() -> list[Column]:
    return [col("record")[field].alias(name) for field, name in SITE_FIELDS.items()]
