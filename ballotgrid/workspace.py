"""Helpers for materializing intermediate tables and sharing computation between a job's outputs."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from ballotgrid.files import TempDirectory, SharedPath

_SPLIT_BYTES = 128 << 20
# Disable compression and dictionary encoding so that a table's size on disk reflects its size in memory.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
_scratch_folders: ContextVar[list[TempDirectory] | None] = ContextVar(
    "scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else one in the warehouse; all executors reach both."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared folder."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/ballotgrid/run-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer it is empty, so no tasks are scheduled."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a scratch Parquet table that survives executor loss."""
    return _store(rows)[0]


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Compute a summary once, and broadcast it if its bytes are within `spark.sql.autoBroadcastJoinThreshold`.

    Spark cannot tell in advance that an aggregate of a large table is small, and would shuffle the
    other side of a join by a handful of keys before finding out. A summary that does turn out large
    is joined like any stored table.
    """
    materialized_df, is_broadcastable = materialize_with_size_check(rows)
    return broadcast(materialized_df) if is_broadcastable else materialized_df


def materialize_with_size_check(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize `rows` and return the scratch table and whether it is small enough to broadcast."""
    materialized_df, folder = _store(rows, **_UNCOMPRESSED_PARQUET_OPTIONS)
    return (
        materialized_df,
        folder.size() <= rows.sparkSession._jconf.autoBroadcastJoinThreshold(),
    )


def _store(rows: DataFrame, **options: str) -> tuple[DataFrame, TempDirectory]:
    spark = rows.sparkSession
    folder = TempDirectory(spark, f"{get_shared_folder(spark)}/ballotgrid")
    if (tracked_folders := _scratch_folders.get()) is not None:
        tracked_folders.append(folder)
    path = f"{folder.qualified()}/rows"
    rows.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path), folder


@contextmanager
def scratch_scope() -> Iterator[list[TempDirectory]]:
    """On exit, delete the scratch tables created inside the block, except those removed from the yielded list."""
    tracked_folders: list[TempDirectory] = []
    token = _scratch_folders.set(tracked_folders)
    try:
        yield tracked_folders
    finally:
        _scratch_folders.reset(token)
        for folder in tracked_folders:
            folder.discard()


def frees_scratch(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to delete the scratch tables it creates, except those its returned DataFrame reads."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as tracked_folders:
            result_df = build(*args, **kwargs)
            input_path_parts = {
                part for file in result_df.inputFiles() for part in file.split("/")
            }
            referenced_folders = [
                folder for folder in tracked_folders if folder.name in input_path_parts
            ]
            tracked_folders[:] = [
                folder
                for folder in tracked_folders
                if folder.name not in input_path_parts
            ]
        if (outer_folders := _scratch_folders.get()) is not None:
            outer_folders.extend(referenced_folders)
        return result_df

    return wrapper


def spread(rows: DataFrame, *key: str, min_tasks: int = 1) -> DataFrame:
    """Repartition expensive-to-parse rows across all cores, unless the input files already give each core a split.

    If `min_tasks` is greater than 1, always repartition into at least that many partitions.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if min_tasks > 1:
        return rows.repartition(max(num_cores, min_tasks), *key)
    if not files:
        # The input size is unknown, and a cluster that is still scaling up reports few cores.
        return rows.repartition(
            max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))), *key
        )
    file_sizes = (SharedPath(spark, unquote(file)).size() for file in files)
    return (
        rows.repartition(num_cores, *key)
        if len(files) < num_cores and sum(file_sizes) < num_cores * _SPLIT_BYTES
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
