"""Tests for keyed updates to versioned tables and the jobs that upsert into them."""

import pytest

from ballotgrid.model import RACE_KEY
from ballotgrid.plans.ingest.geometry import site_points_upsert
from ballotgrid.plans.live.snapshots import latest_snapshot, snapshot_merge
from ballotgrid.sinks.store import (
    COMPACTION_PART_THRESHOLDS,
    RETAINED_COMMITS,
    VersionedStore,
)
from tests.builders import make_live_row, place, make_point_page
from tests.interruptions import stopping_at
from tests.support import (
    assert_same_rows,
    list_part_files,
    run_reference_sql,
    stored,
    values,
)


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "part string, key int, value int"
    )


def test_replace_affects_only_specified_keys(spark, rows, out):
    store = VersionedStore(spark, str(out), ["part"])
    initial_df = rows(("01", 1, 1), ("01", 2, 2), ("a/b=c", 1, 3), ("", 1, 4))
    store.replace(initial_df, initial_df.select("part"))
    store.replace(rows(("01", 2, 9)), rows(("01", 2, 0), ("a/b=c", 1, 0)).drop("value"))
    assert values(VersionedStore(spark, str(out), ["part"]).read()) == [
        ("", 1, 4),
        ("01", 1, 1),
        ("01", 2, 9),
    ]


def test_uncommitted_write_is_not_visible(spark, rows, out):
    VersionedStore(spark, str(out)).overwrite(rows(("a", 1, 1)))
    with stopping_at("/commits/"):
        VersionedStore(spark, str(out)).overwrite(rows(("a", 1, 2)))
    assert values(VersionedStore(spark, str(out)).read()) == [("a", 1, 1)]


def test_only_folders_without_current_rows_are_superseded(spark, rows, out):
    store = VersionedStore(spark, str(out), ["part"])
    for updates_df in (
        rows(("a", 1, 1), ("b", 1, 1)),
        rows(("a", 1, 2)),
        rows(("a", 1, 3)),
    ):
        store.replace(updates_df, updates_df.select("part"))
    with stopping_at("/commits/"):
        store.overwrite(rows(("a", 1, 4)))
    assert [stored(folder, "value") for folder in store.superseded_folders()] == [
        [(2,)]
    ]


def test_small_update_writes_only_changed_rows(spark, rows, out):
    store = VersionedStore(spark, str(out), ["part"])
    store.overwrite(rows(*(("a", key, 0) for key in range(1_000))))
    for value in range(1, 9):
        store.replace(
            updates_df := rows(("a", value % 3, value)), updates_df.drop("value")
        )
    assert len(stored(out / "data/*/content=rows", "key")) == 1_008
    assert values(store.read().where("value > 0")) == [
        ("a", 0, 6),
        ("a", 1, 7),
        ("a", 2, 8),
    ]
    assert store.read().count() == 1_000


def test_disk_usage_stays_bounded_over_many_batches(spark, out):
    versions_on_disk = []
    for batch_id in range(20):
        updates_df = spark.range(batch_id % 2, 10, 2).selectExpr(
            "'a' AS part", "id AS key", f"{batch_id} AS value"
        )
        VersionedStore(spark, str(out), ["part"]).replace(
            updates_df, updates_df.drop("value"), batch_id
        )
        versions_on_disk.append(
            {
                part_file.relative_to(out).parts[1]
                for part_file in list_part_files(out / "data")
            }
        )
    assert (
        max(map(len, versions_on_disk))
        < COMPACTION_PART_THRESHOLDS[0] + RETAINED_COMMITS
    )
    assert values(VersionedStore(spark, str(out), ["part"]).read()) == [
        ("a", key, 18 + key % 2) for key in range(10)
    ]


def test_conflicting_concurrent_write_is_rejected(spark, rows, out):
    first_writer = VersionedStore(spark, str(out))
    second_writer = VersionedStore(spark, str(out))
    first_writer.overwrite(rows(("a", 1, 1)))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(rows(("a", 1, 2)))
    assert values(VersionedStore(spark, str(out)).read()) == [("a", 1, 1)]


def test_snapshot_merge_resumes_after_interruption_and_is_idempotent(
    spark, awkward, out
):
    with stopping_at("0000000002.json"):
        snapshot_merge(spark, awkward, out)
    assert_same_rows(
        snapshot_merge(spark, awkward, out), run_reference_sql(snapshot_merge, awkward)
    )
    assert set(values(snapshot_merge(spark, awkward, out), "outcome")) == {
        ("unchanged",)
    }


def test_snapshot_merge_skips_races_without_newer_snapshot(spark, tables, out):
    dept_8_station = place(1)
    dept_2_station = place(2, municipality="20101")
    snapshot_merge(
        spark,
        tables(
            live_counts=[
                make_live_row(dept_8_station, 1, 1, {"A": 1}),
                make_live_row(dept_2_station, 1, 1, {"A": 2}),
            ]
        ),
        out,
    )
    second_run_dir = tables(
        live_counts=[
            make_live_row(dept_8_station, 2, 2, {"A": 5}),
            make_live_row(dept_2_station, 0, 3, {"A": 9}),
        ]
    )
    assert values(snapshot_merge(spark, second_run_dir, out), "dept", "outcome") == [
        ("8", "updated")
    ]
    assert values(
        VersionedStore(spark, f"{out}/live/stations", RACE_KEY).read(),
        "dept",
        "valid_votes",
    ) == [("2", 2), ("8", 5)]


def test_point_upsert_resumes_after_interruption_and_is_idempotent(spark, awkward, out):
    with stopping_at("0000000002.json"):
        site_points_upsert(spark, awkward, out)
    merged_df = site_points_upsert(spark, awkward, out)
    assert_same_rows(merged_df, run_reference_sql(site_points_upsert, awkward))
    rerun_df = site_points_upsert(spark, awkward, out)
    assert values(rerun_df, "site", "x", "y") == values(merged_df, "site", "x", "y")
    assert set(values(rerun_df, "outcome")) == {("kept",), ("confirmed",)}
    assert set(stored(out / "geometry/unusable_points", "reason")) >= {
        ("no_key",),
        ("no_point",),
    }


def test_late_arriving_stale_snapshot_is_ignored(spark, tables, out):
    latest_snapshot(
        spark, tables(live_counts=[make_live_row(place(1), 5, 5, {"A": 50})]), out
    )
    second_run_dir = tables(
        live_counts=[
            make_live_row(place(1), 1, 9, {"A": 1}),
            make_live_row(place(2, "1.1", "20101"), 1, 9, {"A": 2}),
        ]
    )
    assert values(
        latest_snapshot(spark, second_run_dir, out), "dept", "valid_votes"
    ) == [("2", 2), ("8", 50)]


def test_late_arriving_older_page_does_not_overwrite_points(spark, tables, out):
    site_points_upsert(
        spark, tables(geo_pages=[make_point_page(9, [(7, 1, [9, 9])])]), out
    )
    merged_df = site_points_upsert(
        spark,
        tables(geo_pages=[make_point_page(1, [(7, 1, [1, 1]), (7, 2, [2, 2])])]),
        out,
    )
    assert values(merged_df) == [("7.1", 9, 9, "kept"), ("7.2", 2, 2, "inserted")]
