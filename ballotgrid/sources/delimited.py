"""Parse delimited files supplied as one row per line, where each file has its own header in line 1.

Spark's CSV reader applies one header to all files, which would silently assign votes to the wrong
party. Instead, each line is joined to the header of its own file.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from ballotgrid.functions.columns import ColumnOrName, to_column
from ballotgrid.sources.layout import with_numbers
from ballotgrid.workspace import spread


def split_cells(line: ColumnOrName, separator: str) -> Column:
    """Split a line into cells. Double-quoted cells may contain the separator and escape quotes by doubling them."""
    escaped_sep = re.escape(separator)
    cell_pattern = rf'{escaped_sep}((?:"(?:[^"]++|"")*+"?)?[^{escaped_sep}]*+)'
    raw_cells = regexp_extract_all(concat(lit(separator), line), lit(cell_pattern), 1)

    def unquote(cell: Column) -> Column:
        return when(
            cell.startswith('"'), regexp_replace(cell, '^"|"("?)', "$1")
        ).otherwise(cell)

    return when(to_column(line).contains('"'), transform(raw_cells, unquote)).otherwise(
        split(line, escaped_sep)
    )


def list_files(lines: DataFrame) -> DataFrame:
    """Return one row per `file_path` with its `first_line` and the count of remaining lines as `later_lines`."""
    first_line = when(col("line_no") == 1, col("line_text")).alias("first_line")
    # Aggregate in two steps, because a string aggregate would force sort-based instead of hash aggregation on all lines.
    line_counts = lines.groupBy("file_path", first_line).agg(
        count_if(col("line_no") > 1).alias("later_lines")
    )
    return line_counts.groupBy("file_path").agg(
        F.max("first_line").alias("first_line"),
        F.sum("later_lines").alias("later_lines"),
    )


def split_lines(lines: DataFrame, separator: str, min_tasks: int = 1) -> DataFrame:
    """Parse the non-header lines into `cells` and `numbers`, using at least `min_tasks` partitions."""
    data_lines = spread(
        lines.where(col("line_no") > 1), "file_path", "line_no", min_tasks=min_tasks
    )
    return with_numbers(
        data_lines.withColumn("cells", split_cells("line_text", separator))
    )
