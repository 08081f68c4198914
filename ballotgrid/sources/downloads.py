"""Parse raw results service responses: JSON envelopes containing a base64-encoded workbook."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    try_to_binary,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ballotgrid.functions.json import parse_json_strict
from ballotgrid.functions.times import parse_time
from ballotgrid.sources.xlsx import SheetRow, read_sheets

DOWNLOAD_COLUMNS = ["download_id", "feed_id", "round_no", "dept", "received_at"]

_ENVELOPE_SCHEMA = "struct<archivo string, fecha string, data struct<archivo string>>"
_ROW_FIELDS = pa.schema(
    {
        "sheets": pa.int32(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int64(),
        "columns": pa.list_(pa.int32()),
        "texts": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
    }
)
# Approximate limit on the row data a task buffers in memory.
MAX_BUFFER_BYTES = 8 << 20
_SHEET_START_ROW = SheetRow(0, [], [], [])


def decode_envelopes(downloads: DataFrame) -> DataFrame:
    """Extract each download's `workbook` bytes and `published_at`, setting `problem` if it has no workbook.

    The file is read from `archivo`, falling back to `data.archivo`. The publication time is read from
    `fecha`, falling back to `received_at`.
    """
    encoded = expr(
        "coalesce(nullif(envelope.archivo, ''), nullif(envelope.data.archivo, ''))"
    )
    return downloads.select(
        *DOWNLOAD_COLUMNS, parse_json_strict("body", _ENVELOPE_SCHEMA).alias("envelope")
    ).select(
        *DOWNLOAD_COLUMNS,
        coalesce(parse_time("envelope.fecha"), "received_at").alias("published_at"),
        when(col("envelope").isNull(), "not_object")
        .when(encoded.isNull(), "no_file")
        .alias("problem"),
        try_to_binary(encoded, lit("base64")).alias("workbook"),
    )


def explode_workbooks(
    envelopes: DataFrame, starting_with: str | None = None
) -> DataFrame:
    """Explode workbooks into the `columns` and `texts` of each non-empty sheet row.

    If `starting_with` is set, keep only rows whose first non-empty cell equals it. Every sheet also
    emits an empty row 0, and an unreadable download emits a single row with null sheet fields,
    so neither is silently dropped. `status` is `ok`, `not_object`, `no_file` or `bad_file`.
    """
    files = envelopes.withColumn("file_bytes", octet_length("workbook").cast("bigint"))
    schema = StructType(
        [*files.drop("workbook").schema, *from_arrow_schema(_ROW_FIELDS)]
    )
    is_readable = col("sheet_no").isNotNull()
    status_cols = {
        "status": when(is_readable, "ok").otherwise(
            coalesce("problem", lit("bad_file"))
        ),
        "file_bytes": when(is_readable, col("file_bytes")),
        "published_at": when(is_readable, col("published_at")),
    }
    return (
        files.mapInArrow(partial(_parse_workbook_batches, starting_with), schema)
        .withColumns(status_cols)
        .drop("problem")
    )


def read_workbook_rows(
    downloads: DataFrame, starting_with: str | None = None
) -> DataFrame:
    """Decode downloads and return their sheet rows. See `explode_workbooks` for the output format."""
    return explode_workbooks(decode_envelopes(downloads), starting_with)


def get_download_statuses(rows: DataFrame) -> DataFrame:
    """Reduce workbook rows to one status row per download."""
    first_rows = rows.where("row_no = 0 AND coalesce(sheet_no, 1) = 1")
    return first_rows.select(
        *DOWNLOAD_COLUMNS, "status", "file_bytes", "sheets", "published_at"
    )


def get_rejected_downloads(downloads: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return unreadable downloads in full, with a `reason`. `statuses` may be download statuses or workbook rows."""
    reasons = statuses.where("status <> 'ok'").selectExpr(
        "download_id", "status AS reason"
    )
    return downloads.join(reasons, "download_id")


def _iter_sheet_rows(workbook: bytes, starting_with: str | None) -> Iterator[tuple]:
    for sheet_no, (sheet_count, sheet_name, rows) in enumerate(
        read_sheets(workbook), 1
    ):
        matching_rows = (row for row in rows if starting_with in (None, row.texts[0]))
        yield from (
            (sheet_count, sheet_no, sheet_name, *row)
            for row in chain([_SHEET_START_ROW], matching_rows)
        )


def _chunk_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into chunks of roughly `MAX_BUFFER_BYTES`. Each row must end with the `SheetRow` fields."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        *_, texts, _ = row
        chunk.append(row)
        chunk_bytes += sum(map(len, texts)) + 64 * (len(texts) + 4)
        if chunk_bytes >= MAX_BUFFER_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _parse_workbook(
    workbook: bytes | None, starting_with: str | None
) -> Iterable[tuple]:
    """Parse a workbook into rows, or return a single placeholder row if it is unreadable.

    A corrupt archive can raise too many exception types to list, and any of them rejects the whole workbook.
    It is therefore parsed in full before any row is emitted, and parsed again if it is too large to buffer.
    """
    chunk_count, last_chunk = 0, None
    try:
        for last_chunk in _chunk_rows(
            _iter_sheet_rows(workbook, starting_with) if workbook else ()
        ):
            chunk_count += 1
    except Exception:
        chunk_count = 0
    if chunk_count > 1:
        return _iter_sheet_rows(workbook, starting_with)
    return last_chunk if chunk_count else [(None, None, None, *_SHEET_START_ROW)]


def _parse_workbook_batches(
    starting_with: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata, files = batch.drop_columns(["workbook"]), enumerate(batch["workbook"])
        rows = (
            (file_index, *row)
            for file_index, file in files
            for row in _parse_workbook(file.as_py(), starting_with)
        )
        for chunk in _chunk_rows(rows):
            file_indices, *columns = zip(*chunk)
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, _ROW_FIELDS)
            ]
            names = metadata.schema.names + _ROW_FIELDS.names
            yield pa.record_batch(
                metadata.take(list(file_indices)).columns + arrays, names
            )
