"""Test helpers for reading job output and comparing it with expected results."""

import json
import math
import os
from collections.abc import Iterable
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ballotgrid.jobs import Job
from ballotgrid.plans.statements import build_sql_statement
from ballotgrid.sources.tables import SCHEMAS

# Maximum error from rounding a coordinate to five decimal places.
ROUNDING_TOLERANCE = 0.5000001e-5


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_reference_rows(query_name: str, data_dir: str) -> list[dict]:
    """Run one of the SQL files that the reference statements are built from and return its rows."""
    return (
        connect_duckdb(data_dir)
        .sql(build_sql_statement(query_name))
        .to_arrow_table()
        .to_pylist()
    )


def run_reference_sql(job: Job, data_dir: str) -> pa.Table:
    return (
        connect_duckdb(data_dir).sql(build_sql_statement(job.__name__)).to_arrow_table()
    )


def assert_matches_reference_sql(spark: SparkSession, job: Job, data_dir: str) -> None:
    assert_same_rows(job(spark, data_dir), run_reference_sql(job, data_dir))


def rounded_share(numerator: int, denominator: int) -> float:
    """Return the ratio rounded half away from zero to four decimal places, or 0 if there is no denominator."""
    basis_points = Fraction(10_000 * numerator, denominator) if denominator else 0
    return (
        math.copysign(math.floor(abs(basis_points) + Fraction(1, 2)), basis_points)
        / 10_000
    )


def stored(table_dir: Path, *columns: str) -> list[tuple]:
    """Read columns of a Parquet table as sorted tuples. Partition columns are returned as strings."""
    relation = duckdb.sql(
        f"FROM read_parquet('{table_dir}/**/part-*.parquet', hive_types_autocast = false)"
    )
    return sorted(relation.select(*columns).fetchall(), key=_order)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_order
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | list[dict],
    tolerance: float = 1e-10,
) -> None:
    """Assert equal columns and rows, including duplicates, in any row order. Floats may differ by `tolerance`."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        assert all(row.keys() == set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.count)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for row, (got, want) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            matches = got == want or (
                name in float_cols
                and got == pytest.approx(want, rel=1e-10, abs=tolerance)
            )
            assert (
                matches
            ), f"{name} should be {want!r} in {actual.slice(row, 1).to_pylist()[0]}"


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written by all exchanges in its plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_records = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_records + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def list_part_files(output_dir: Path) -> list[Path]:
    return sorted(Path(output_dir).rglob("part-*"))


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part in list_part_files(output_dir)
        for line in part.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def read_output_json(output_dir: Path) -> list:
    """Parse every line under `output_dir` as strict JSON, rejecting NaN and Infinity."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return [
        json.loads(line, parse_constant=reject_constant)
        for line in read_output_lines(output_dir)
    ]


def _order(row: Iterable) -> list[tuple]:
    return [(value is None, 0 if value is None else value) for value in row]
