"""Read the archive of past elections: a catalog and one pipe-delimited results file per *subprocess*.

Files are stored at `history/<batch>/<subprocess id>/votos_totales.csv`. Each has *place columns* for
the geographic levels its election was counted at. All other columns are *options*: parties and totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    expr,
    from_json,
    regexp_extract,
    size,
    when,
)

from ballotgrid.functions.numbers import total
from ballotgrid.functions.text import last_word, storage_name
from ballotgrid.operators.salting import SaltedTable
from ballotgrid.sources.delimited import split_cells, split_lines
from ballotgrid.sources.layout import HeaderLayout, option_count

# Catalog source field -> output column. Any field may appear at any nesting level.
CATALOG_FIELDS = {
    "id_sub_proceso": "subprocess_id",
    "nom_sub_proceso": "subprocess_name",
    "id_proceso_electoral": "process_id",
    "nombre_proceso_electoral": "process_name",
    "id_agrupacion_proceso": "category_id",
    "nom_agrupacion_proceso": "category_name",
    "estado": "status",
}
MUNICIPAL_CATEGORY = "Elecciones Municipales"

# A file may have a code and a name column for each of these levels.
PLACE_LEVELS = [
    "PAIS",
    "DEPARTAMENTO",
    "PROVINCIA",
    "MUNICIPIO",
    "CIRCUNSCRIPCION",
    "RECINTO",
    "MESA",
]
PLACE_HEADERS = {
    f"{kind} {level}": level.lower() + suffix
    for level in PLACE_LEVELS
    for kind, suffix in (("Codigo", ""), ("Nombre", "_nombre"))
}
# Option columns that hold totals rather than party votes.
TOTAL_OPTIONS = ["VALIDOS", "BLANCOS", "NULOS", "EMITIDOS", "INSCRITOS"]

_HISTORY_ROOT = "history/"
_PATH_PATTERN = r"^history/[^/]+/([^/]+)/votos_totales\.csv\z"
_SEPARATOR = "|"
_LAYOUT = HeaderLayout(PLACE_HEADERS)
# A task that writes to multiple partitions sorts all its rows first. This many unpivoted rows take about 100 MB.
_ROWS_PER_TASK = 250_000
# Each unpivoted row repeats its line's place columns, so lines above this size count as several when sizing tasks.
_BYTES_PER_LINE = 250


def read_catalog(base_docs: DataFrame) -> DataFrame:
    """Flatten the catalog to one row per subprocess, taking each field from the deepest level where it is not null."""
    fields_ddl = ", ".join(
        f"{field} {'bigint' if field.startswith('id_') else 'string'}"
        for field in CATALOG_FIELDS
    )
    process_schema = f"struct<{fields_ddl}, sub_procesos array<struct<{fields_ddl}>>>"
    schema = f"array<struct<{fields_ddl}, proceso_electorals array<{process_schema}>>>"
    return (
        base_docs.where("doc_kind = 'catalog' AND doc_name = 'catalog'")
        .select(explode(from_json("body", schema)).alias("category"))
        .withColumn("process", explode("category.proceso_electorals"))
        .withColumn("subprocess", explode("process.sub_procesos"))
        .selectExpr(
            *(
                f"coalesce(subprocess.{field}, process.{field}, category.{field})"
                for field in CATALOG_FIELDS
            )
        )
        .toDF(*CATALOG_FIELDS.values())
        .withColumns(
            {
                "election_year": last_word("process_name"),
                "file_name": storage_name("subprocess_name"),
            }
        )
    )


def _filter_history_lines(file_lines: DataFrame) -> DataFrame:
    return file_lines.where(
        col("file_path").startswith(_HISTORY_ROOT)
        & col("file_path").rlike(_PATH_PATTERN)
    )


def _subprocess_id() -> Column:
    return (
        regexp_extract("file_path", _PATH_PATTERN, 1)
        .try_cast("bigint")
        .alias("subprocess_id")
    )


def list_history_files(file_lines: DataFrame) -> DataFrame:
    """List the landed history files, with the `subprocess_id` parsed from each path."""
    return (
        _filter_history_lines(file_lines)
        .select("file_path")
        .distinct()
        .select("file_path", _subprocess_id())
    )


def inspect_history_files(file_lines: DataFrame) -> DataFrame:
    """Return each history file's `header`, `layout`, `data_lines` count, `data_bytes` and validation `status`.

    `is_loadable` is false if a file has no place column or has a line with more cells than its header.
    Missing trailing cells are treated as empty, and empty lines are ignored.
    """
    lines = _filter_history_lines(file_lines)
    first_line = when(col("line_no") == 1, col("line_text")).alias("first_line")
    file_stats = (
        lines.groupBy("file_path", first_line)
        .agg(
            F.max(size(split_cells("line_text", _SEPARATOR))).alias("widest"),
            expr("count_if(line_no > 1 AND line_text <> '') AS data_lines"),
            expr("sum(if(line_no > 1, octet_length(line_text), 0)) AS data_bytes"),
        )
        .groupBy("file_path")
        .agg(
            split_cells(F.max("first_line"), _SEPARATOR).alias("header"),
            F.max("widest").alias("widest"),
            F.sum("data_lines").alias("data_lines"),
            F.sum("data_bytes").alias("data_bytes"),
        )
    )
    status = (
        when(
            expr("header IS NULL OR size(layout.options) = layout.width"),
            "no_place_column",
        )
        .when(expr("widest > layout.width"), "long_line")
        .when(expr("data_lines = 0"), "empty")
        .otherwise("ok")
    )
    return (
        file_stats.select("*", _subprocess_id(), _LAYOUT.of("header").alias("layout"))
        .withColumn("status", status)
        .withColumn("is_loadable", col("status").isin("ok", "empty"))
        .drop("widest")
    )


def read_history(file_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Unpivot `files` to one row per line and option, with `column_no`, `opcion`, `conteo` and all place columns.

    `files` must have `file_path`, `layout`, `data_lines` and `data_bytes`; other columns are passed through. A file
    without options yields one row per line with a null option. The output is many times larger than the input,
    so the task count is based on the estimated number and width of the output rows.
    """
    row_estimate_sql = f"greatest(data_lines, data_bytes div {_BYTES_PER_LINE}) * greatest(size(layout.options), 1)"
    file_estimates = files.withColumn("long_rows", expr(row_estimate_sql)).drop(
        "data_bytes"
    )
    headers = SaltedTable(
        file_estimates.withColumnRenamed("data_lines", "row_count"), ["file_path"]
    )
    num_tasks = headers.stored.agg(total("long_rows")).first()[0] // _ROWS_PER_TASK + 1
    lines = _filter_history_lines(file_lines).where("line_text <> ''")
    # Repartition before the join to avoid shuffling the layouts, unless a shuffle join would reduce the task count again.
    if headers.is_broadcast:
        lines = headers.join_to(split_lines(lines, _SEPARATOR, num_tasks))
    else:
        lines = split_lines(headers.join_to(lines), _SEPARATOR, num_tasks)
    place_cols = [
        _LAYOUT.text(header).alias(name) for header, name in PLACE_HEADERS.items()
    ]
    return (
        lines.select("*", *place_cols)
        .withColumn("option", explode_outer("layout.options"))
        .select(
            *files.drop("layout", "data_lines", "data_bytes").columns,
            "line_no",
            expr("option.position + 1 AS column_no"),
            *PLACE_HEADERS.values(),
            expr("nullif(option.name, '') AS opcion"),
            option_count(col("option")).alias("conteo"),
        )
    )
