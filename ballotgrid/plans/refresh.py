"""The whole chain: from landed geometry and downloads to published documents and map layers."""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotgrid.files import SharedPath
from ballotgrid.functions.times import stamp_text
from ballotgrid.model import FIRST_ROUND, RUNOFF
from ballotgrid.operators.votes import filter_by_round
from ballotgrid.plans.ingest import count_files, geometry, workbooks
from ballotgrid.plans.maps import layers
from ballotgrid.plans.maps.runoff import runoff_site_layer, runoff_territory_layer
from ballotgrid.plans.results import first_round, governor, runoff
from ballotgrid.sinks.datasets import write_lines
from ballotgrid.sinks.timestamps import TIMESTAMP
from ballotgrid.sources.published import read_map_bundles
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import resolve_output_folder, run_concurrently, scratch_scope

FOLDER = "refresh"

_LOG_SCHEMA = "run_no int, stage_no int, stage string, job string, row_count bigint"


class RunLog:
    """The jobs that one refresh has finished, as a file each. An unfinished run is taken up again."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._stage_no = 0
        finished = [
            name for name in SharedPath(spark, folder).names() if name.endswith(".done")
        ]
        self._run_no = len(finished) + 1

    def run_stage(self, stage: str, jobs: dict[str, Callable[[], DataFrame]]) -> None:
        """Run independent jobs side by side, skipping those that this run has finished before."""
        self._stage_no += 1

        @scratch_scope()
        def run(name: str) -> None:
            marker = SharedPath(
                self._spark, f"{self._folder}/{self._run_no}/{name}.json"
            )
            if not marker.exists():
                entry = {
                    "run_no": self._run_no,
                    "stage_no": self._stage_no,
                    "stage": stage,
                    "job": name,
                }
                marker.publish_text(
                    json.dumps(entry | {"row_count": jobs[name]().count()})
                )

        run_concurrently(self._spark, *(partial(run, name) for name in jobs))

    def finish(self) -> DataFrame:
        """Close the run and return one row per job, with the number of rows it gave."""
        SharedPath(self._spark, f"{self._folder}/{self._run_no}.done").publish_text("")
        entries = self._spark.read.json(
            f"{self._folder}/{self._run_no}", _LOG_SCHEMA, pathGlobFilter="*.json"
        )
        return entries.orderBy("stage_no", "job")


def full_refresh(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Run every entry point in order, each on what the earlier ones stored, and return the log of the run.

    Called again on the same folder after a stop, it runs only the jobs that had not finished. After a
    complete run it starts anew, from whatever has landed since.
    """
    landed = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    log = RunLog(spark, f"{out}/{FOLDER}")

    def on(tables: Tables, *jobs: Callable[..., DataFrame]) -> dict:
        """The jobs by name, each ready to run on these tables."""
        return {job.__name__: partial(job, spark, tables, out) for job in jobs}

    log.run_stage(
        "ingest",
        on(
            landed,
            geometry.geo_layer_ingest,
            geometry.department_territories,
            workbooks.results_from_downloads,
        ),
    )

    ingested = workbooks.IngestedCount(spark, f"{out}/{workbooks.FOLDER}")
    turnout, tallies = ingested.as_tables(landed.contests)
    count = landed.replacing(
        turnout=turnout,
        tallies=tallies,
        site_points=geometry.read_stored_site_points(spark, out),
    )
    log.run_stage(
        "first_round",
        on(
            count,
            first_round.publish_first_round,
            governor.governor_site_view,
            governor.site_geojson_export,
        )
        | on(count, governor.department_legend, count_files.export_contest_csv),
    )
    first, second = (
        filter_by_round(ingested.sheets.read(), round_no)
        for round_no in (FIRST_ROUND, RUNOFF)
    )
    log.run_stage(
        "freshness",
        {
            "first_round_timestamp": partial(
                _stamp, first, f"{out}/{first_round.FOLDER}"
            )
        },
    )
    log.run_stage(
        "runoff",
        on(
            count,
            runoff.runoff_site_results,
            runoff.runoff_summary,
            runoff.runoff_party_shares,
        )
        | on(count, runoff.two_way_projection),
    )
    log.run_stage(
        "freshness",
        {"runoff_timestamp": partial(_stamp, second, f"{out}/{runoff.FOLDER}", "dept")},
    )

    maps = count.replacing(
        map_bundles=read_map_bundles(spark, f"{out}/{first_round.FOLDER}")
    )
    log.run_stage(
        "maps",
        on(
            maps,
            layers.site_layer,
            layers.territory_layer,
            runoff_site_layer,
            runoff_territory_layer,
        )
        | on(maps, layers.municipal_site_layer, layers.municipal_territory_layer),
    )
    return log.finish()


def _stamp(sheets: DataFrame, folder: str, *by: str) -> DataFrame:
    """Write the time of the latest sheet beside a round's documents."""
    latest = (
        sheets.groupBy(*by)
        .agg(stamp_text(F.max("published_at")).alias("value"))
        .dropna()
    )
    write_lines(latest, f"{folder}/{TIMESTAMP}", by)
    return latest
