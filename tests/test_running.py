"""Tests for the CLI, shared scratch storage and the query plans that jobs produce."""

import re
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, udf

from ballotgrid.__main__ import main
from ballotgrid.files import SharedPath
from ballotgrid.jobs import discover_jobs
from ballotgrid.model import ADMIN_HEADERS
from ballotgrid.operators.salting import SaltedTable
from ballotgrid.operators.votes import filter_by_round, compute_site_standings
from ballotgrid.plans.analysis.comparisons import scope_margins
from ballotgrid.plans.ingest.count_files import contest_folders
from ballotgrid.plans.maps.places import sites_outside_territory
from ballotgrid.plans.maps.published import area_turnout_rollup, party_strength_map
from ballotgrid.sources.count_files import CountFiles, list_count_files
from ballotgrid.sources.tables import Tables
from ballotgrid.workspace import (
    frees_scratch,
    materialize_lookup,
    materialize,
    materialize_with_size_check,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
    spread,
)
from tests.builders import make_six_station_election
from tests.support import stored, values


def test_cli_lists_jobs(capsys):
    main([])
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines] == list(discover_jobs())


def test_cli_runs_job_with_parameters(spark, tables, tmp_path, out):
    tables_dir = tables(**make_six_station_election((1, "gobernador")))
    save_path = tmp_path / "saved"
    main(
        [
            "quick_count",
            "--tables",
            tables_dir,
            "--out",
            str(out),
            "--set",
            "sample_size=2",
            "--save",
            str(save_path),
        ]
    )
    assert set(stored(save_path, "stations", "sampled_stations")) == {(6, 2)}
    assert len(stored(out / "quick_count/stations", "station")) == 2


@pytest.mark.parametrize(
    "options",
    [[], ["--tables", "x", "--set", "size=2"], ["--tables", "x", "--set", "seed=a b"]],
)
def test_cli_rejects_invalid_options(options):
    with pytest.raises(SystemExit):
        main(["quick_count", *options])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("size", [0, 2, 30_000])
def test_lookup_table_is_complete_and_computed_once(spark, configure, size):
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    df = spark.range(size).selectExpr(
        "id", "if(id % 2 = 0, NULL, struct(id, array(struct(id)) AS ids)) AS nested"
    )
    evaluation_count = spark.sparkContext.accumulator(0)
    lookup_df = materialize_lookup(
        df.where(udf(lambda _: evaluation_count.add(1) or True, "boolean")("id"))
    )
    assert values(lookup_df) == values(df)
    assert evaluation_count.value == size


def test_broadcast_depends_on_byte_size_not_row_count(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert materialize_with_size_check(spark.range(100_000))[1]
    assert not materialize_with_size_check(
        spark.range(20).selectExpr("repeat('x', 100000) AS text")
    )[1]


def test_job_keeps_only_scratch_tables_referenced_by_its_result(spark):
    intermediate_files = []

    @frees_scratch
    def job() -> DataFrame:
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return materialize(intermediate_df)

    assert job().count() == 3
    assert intermediate_files and not any(
        SharedPath(spark, file).exists() for file in intermediate_files
    )


def test_only_small_tables_are_repartitioned_to_default_parallelism(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "a b+ñ%.parquet"
    pq.write_table(pa.table({"id": range(1000)}), path)
    df = spark.read.parquet(str(path))
    partition_ids_df = spread(df, "id").select(spark_partition_id()).distinct()
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr("ballotgrid.workspace._SPLIT_BYTES", 1)
    assert spread(df, "id") is df


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
    assert not any(SharedPath(spark, file).exists() for file in inner_df.inputFiles())
    assert materialize(outer_df).count() == 3


def test_salted_join_splits_skewed_key_across_partitions_without_losing_rows(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(0, 1_200_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    key_counts_df = (
        skewed_df.groupBy("key").agg(F.count("*").alias("row_count")).where("key <> 7")
    )
    salted_table = SaltedTable(key_counts_df, ["key"])
    rows_per_partition = [
        count
        for _, count in values(
            salted_table.join_to(skewed_df).groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(rows_per_partition),
        salted_table.join_to(skewed_df, "left_anti").count(),
    ) == (1_199_200, 800)
    assert max(rows_per_partition) < 300_000


def test_large_file_header_join_spans_partitions_with_broadcast_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    lines_df = spark.range(1, 160_002).selectExpr(
        "'counts/a/1/dos/alcalde/validos.csv' AS file_path",
        "id AS line_no",
        f"if(id = 1, '{','.join(ADMIN_HEADERS)},A', '1,,1,,1,,1,,1,1,2') AS line_text",
    )
    tallies_df = CountFiles(lines_df, list_count_files(lines_df), []).tallies()
    votes_per_partition = [
        votes
        for _, votes in values(tallies_df.groupBy(spark_partition_id()).sum("votes"))
    ]
    assert sum(votes_per_partition) == 320_000 and max(votes_per_partition) < 160_000


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "hdfs:///tables/"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf=conf))
        == "hdfs:///tables"
    )


def capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_site_standings_shuffle_once_and_push_down_filters(spark, sample, capsys):
    plan = capture_query_plan(
        compute_site_standings(
            filter_by_round(Tables(spark, sample).tallies, 1, "gobernador")
        ),
        capsys,
    )
    assert plan.count("hashpartitioning(") == 1
    assert "EqualTo(round_no,1)" in plan and "EqualTo(contest,gobernador)" in plan


def test_turnout_rollup_prunes_shares_column(spark, sample, capsys):
    assert "shares_json" not in capture_query_plan(
        area_turnout_rollup(spark, sample), capsys
    )


@pytest.mark.parametrize(
    "job", [sites_outside_territory, contest_folders, party_strength_map, scope_margins]
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, sample, capsys, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow",
        capture_query_plan(job(spark, sample), capsys),
    )
