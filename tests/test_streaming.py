"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import uuid
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from ballotgrid.model import RACE_KEY
from ballotgrid.sinks.store import VersionedStore
from ballotgrid.sources.tables import Tables
from ballotgrid.streaming.downloads import stream_download_ingest
from ballotgrid.streaming.monitors import stream_freshness, stream_station_revisions
from ballotgrid.streaming.results import (
    start_site_votes_stream,
    stream_scope_results,
    stream_site_upsert,
)
from tests.builders import NOON, to_arrow_table, make_live_row, place
from tests.interruptions import run_with_restarts
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    stored,
    values,
    read_output_lines,
)

STREAMS = [
    (stream_scope_results, "/scopes/"),
    (stream_site_upsert, "/sites/"),
    (stream_freshness, "/departments/"),
    (stream_station_revisions, "/stations/"),
]


@pytest.mark.parametrize(("job", "stop_at"), STREAMS)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, awkward, tmp_path, out, job, stop_at
):
    result = run_with_restarts(
        spark, job, awkward, "live_counts", tmp_path, out, stop_at
    )
    assert_same_rows(result, run_reference_sql(job, awkward))


@pytest.mark.parametrize("job", [stream_download_ingest, *(job for job, _ in STREAMS)])
def test_stream_output_is_empty_without_input_files(spark, awkward, tmp_path, job):
    for table_name in ("live_counts", "downloads"):
        (tmp_path / f"{table_name}.parquet").mkdir()
    assert (
        job(
            spark, Tables(spark, tmp_path, contests=Tables(spark, awkward).contests)
        ).count()
        == 0
    )


def test_running_stream_rewrites_only_races_with_newer_snapshots(spark, tmp_path, out):
    source_dir = tmp_path / "live_counts.parquet"
    source_dir.mkdir()
    query = start_site_votes_stream(
        Tables(spark, tmp_path).stream("live_counts"),
        str(out),
        every="100 milliseconds",
    )

    def ingest_batch(*rows: dict) -> list[tuple]:
        pq.write_table(to_arrow_table("live_counts", list(rows)), tmp_path / "arriving")
        (tmp_path / "arriving").rename(source_dir / f"{uuid.uuid4()}.parquet")
        query.processAllAvailable()
        return values(
            VersionedStore(spark, f"{out}/sites", RACE_KEY).read(),
            "dept",
            "site",
            "votes",
        )

    initial_rows = [
        make_live_row(place(1, "7.1"), 0, 0, {"A": 1}),
        make_live_row(place(2, "7.2"), 0, 0, {"A": 2}),
    ]
    try:
        assert (
            len(
                ingest_batch(
                    *initial_rows,
                    make_live_row(place(3, "9.1", "20101"), 0, 0, {"A": 3}),
                )
            )
            == 3
        )
        current_rows = ingest_batch(make_live_row(place(1, "7.1"), 1, 1, {"A": 5}))
        assert current_rows == [("2", "9.1", 3), ("8", "7.1", 5)]
        assert (
            ingest_batch(
                *(
                    row | {"received_at": NOON + timedelta(hours=9)}
                    for row in initial_rows
                )
            )
            == current_rows
        )
    finally:
        query.stop()
    assert Counter(partition_dir.name for partition_dir in out.rglob("dept=*")) == {
        "dept=8": 2,
        "dept=2": 1,
    }


def test_published_timestamps_are_monotonic(spark, tmp_path, out):
    (tmp_path / "live_counts.parquet").mkdir()
    for batch_id, published_offset in enumerate((3, 1)):
        batch_table = to_arrow_table(
            "live_counts",
            [make_live_row(place(1), published_offset, 5 + batch_id, None)],
        )
        pq.write_table(
            batch_table, tmp_path / f"live_counts.parquet/{batch_id}.parquet"
        )
        stream_freshness(spark, tmp_path, out)
        assert (
            read_output_lines(out / "streams/freshness/timestamps")
            == ["2025-03-09 15:00:00"] * 2
        )


@pytest.mark.parametrize(
    ("job", "store"),
    [(stream_scope_results, "*/stations"), (stream_site_upsert, "*/sites")],
)
def test_snapshot_split_across_batches_is_written_once(
    spark, awkward, tmp_path, out, job, store
):
    (tmp_path / "live_counts.parquet").mkdir()
    for batch_id in range(3):
        batch_rows = [
            make_live_row(place(i, f"1.{i}"), 1, 1, {"A": 1})
            for i in range(10 * batch_id, 10 * batch_id + 10)
        ]
        pq.write_table(
            to_arrow_table("live_counts", batch_rows),
            tmp_path / f"live_counts.parquet/{batch_id}.parquet",
        )
        job(
            spark,
            Tables(spark, tmp_path, contests=Tables(spark, awkward).contests),
            out,
        )
    assert (
        len(stored(out / f"streams/{store}/data/*/content=rows", "published_at")) == 30
    )


def test_station_revisions_use_rocksdb_state_store_regardless_of_session_config(
    spark, awkward, out
):
    stream_station_revisions(spark, awkward, out)
    assert (
        "RocksDBStateStoreProvider"
        in (out / "streams/revisions/checkpoint/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
