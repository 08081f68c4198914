"""Test helpers for injecting job failures and feeding streams incrementally."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ballotgrid.files import SharedPath
from ballotgrid.jobs import Job
from ballotgrid.sources.tables import Tables
from tests.builders import to_arrow_table
from tests.support import read_table_rows


@contextmanager
def stopping_at(fragment: str) -> Iterator[None]:
    """Simulate a crash just before publishing a control file whose path contains `fragment`; assert that the block fails."""
    original_publish = SharedPath.publish_text

    def publish_or_fail(path: SharedPath, text: str) -> None:
        if fragment in path.qualified():
            raise InterruptedError("stopped for the test")
        original_publish(path, text)

    with mock.patch.object(SharedPath, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="for the test"
    ):
        yield


def run_with_restarts(
    spark: SparkSession,
    job: Job,
    source_dir: str,
    table_name: str,
    input_dir: Path,
    out_dir: Path,
    stop_at: str,
) -> DataFrame:
    """Shuffle a table's rows into three input files, restarting a streaming job after writing each one.

    The second batch fails once, succeeds on retry, and is then replayed by deleting its checkpoint commit.
    """
    rows = read_table_rows(source_dir, table_name)
    random.Random(0).shuffle(rows)
    (input_dir / f"{table_name}.parquet").mkdir()
    input_tables = Tables(spark, input_dir, contests=Tables(spark, source_dir).contests)

    def write_input_file(file_no: int, batch_rows: list[dict]) -> None:
        pq.write_table(
            to_arrow_table(table_name, batch_rows),
            input_dir / f"{table_name}.parquet/{file_no}.parquet",
        )

    first_end = len(rows) // 20
    second_end = len(rows) * 19 // 20
    write_input_file(0, rows[:first_end])
    job(spark, input_tables, out_dir)
    write_input_file(1, rows[first_end:second_end])
    with stopping_at(stop_at):
        job(spark, input_tables, out_dir)
    job(spark, input_tables, out_dir)
    for commit_file in out_dir.glob("streams/*/checkpoint/commits/*1*"):
        commit_file.unlink()
    write_input_file(2, rows[second_end:])
    return job(spark, input_tables, out_dir)
