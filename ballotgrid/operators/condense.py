"""Mergeable aggregation over vectors, for summaries that have no built-in Spark function."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema

# A task reduces its buffers each time it has read more than this many new values.
_MAX_BUFFERED_VALUES = 2_000_000


def iter_group_matrices(
    batch: pa.RecordBatch, group_cols: Sequence[str], vector_col: str
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each group key in the batch with its vectors as matrix rows. A group's vectors must have equal length."""
    indexed = pa.table(batch.select(group_cols)).append_column(
        "row", pa.array(np.arange(len(batch)))
    )
    groups = indexed.group_by(group_cols, use_threads=False).aggregate(
        [("row", "list")]
    )
    for key, row_idx in zip(
        zip(*(groups[name].to_pylist() for name in group_cols)), groups["row_list"]
    ):
        yield key, batch[vector_col].take(row_idx.values).flatten().to_numpy(
            zero_copy_only=False
        ).reshape(len(row_idx), -1)


def reduce_to_matrices(
    df: DataFrame,
    group_cols: Sequence[str],
    reduce_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Reduce each group's `vector` rows to one small `matrix`. Rows with a null in any key column are dropped.

    `reduce_fn` must reduce a matrix to a few rows that can substitute for it, such as the convex hull
    vertices of a point set. It runs both map-side and after the shuffle, so a task buffers only a
    bounded number of rows plus the partial aggregates, never an entire group.
    """
    schema = df.select(*group_cols, array("vector").alias("matrix")).schema.toNullable()
    group_cols, arrow_schema = list(group_cols), to_arrow_schema(schema)

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, num_buffered = defaultdict(list), 0
        for batch in batches:
            for key, matrix in iter_group_matrices(batch, group_cols, "vector"):
                buffers[key].append(matrix)
                num_buffered += matrix.size
            if num_buffered > _MAX_BUFFERED_VALUES:
                buffers.update(
                    {
                        key: [reduce_fn(np.vstack(matrices))]
                        for key, matrices in buffers.items()
                    }
                )
                num_buffered = 0
        summaries = [
            dict(zip(group_cols, key), matrix=reduce_fn(np.vstack(matrices)).tolist())
            for key, matrices in buffers.items()
        ]
        yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    def reduce_partitions(vectors_df: DataFrame) -> DataFrame:
        return vectors_df.select(*group_cols, "vector").mapInArrow(
            reduce_batches, schema
        )

    return reduce_partitions(
        reduce_partitions(df.dropna(subset=group_cols))
        .repartition(*group_cols)
        .withColumn("vector", explode("matrix"))
    )
