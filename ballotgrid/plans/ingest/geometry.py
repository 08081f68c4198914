"""Geometry ingestion jobs: layers from raw GeoJSON pages, site locations and boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from ballotgrid.operators.geography import get_latest_points, territories_by_department
from ballotgrid.sinks.datasets import write_table
from ballotgrid.sinks.store import VersionedStore
from ballotgrid.sources.geojson import (
    FEATURE_SCHEMA,
    PAGE_KEY,
    to_site_points,
    get_latest_site_points,
    read_features,
    geometry_metrics,
)
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.sources.topojson import (
    FEATURE_KEY,
    decode_rings,
    read_territories,
    filter_topologies,
)
from ballotgrid.workspace import (
    frees_scratch,
    materialize_lookup,
    materialize,
    resolve_output_folder,
    run_concurrently,
)

FOLDER = "geometry"
LAYERS_FOLDER = f"{FOLDER}/layers"

SITE_LAYER = "recintos"
SITE_LAYER_YEAR = 2025
# A point whose coordinates both change by less than this is classified as confirmed rather than moved.
_MOVE_TOLERANCE_DEGREES = 0.00001


@frees_scratch
def geo_layer_ingest(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw GeoJSON pages into layers partitioned by year and name, and return per-feature geometry metrics.

    A rerun overwrites and returns only the partitions it writes. Unreadable pages are reported.
    """
    out = resolve_output_folder(spark, out_dir)
    features = materialize(read_features(Tables.of(spark, data).geo_pages))
    valid_features = features.where("problem IS NULL").drop("problem")
    unreadable_pages = features.where("problem IS NOT NULL").selectExpr(
        *PAGE_KEY, "problem AS reason"
    )
    partition_cols = ["layer_year", "layer_name"]
    stored, written_partitions, _ = run_concurrently(
        spark,
        lambda: write_table(
            valid_features, f"{out}/{LAYERS_FOLDER}", partition_cols, keep_others=True
        ),
        lambda: materialize_lookup(valid_features.select(*partition_cols).distinct()),
        lambda: write_table(unreadable_pages, f"{out}/{FOLDER}/unreadable_pages"),
    )
    return (
        stored.join(written_partitions, partition_cols, "left_semi")
        .select(*stored.columns, *geometry_metrics())
        .drop("coordinates")
    )


def read_stored_site_points(
    spark: SparkSession, out_dir: str, layer_year: int = SITE_LAYER_YEAR
) -> DataFrame:
    """Read the site layer written by `geo_layer_ingest` as a `site_points` table."""
    layers = spark.read.schema(FEATURE_SCHEMA).parquet(f"{out_dir}/{LAYERS_FOLDER}")
    sites = layers.where(
        (col("layer_year") == layer_year) & (col("layer_name") == SITE_LAYER)
    )
    return get_latest_site_points(to_site_points(sites)).drop("site")


@frees_scratch
def site_points_upsert(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    layer_year: int = SITE_LAYER_YEAR,
) -> DataFrame:
    """Upsert site locations from raw point pages and return the outcome for each site.

    A new store is seeded from `site_points`. Each point records its source page, so an earlier page never overwrites
    it, even in a later run. No rows are deleted, and features missing a key or point are reported.
    """
    tables = Tables.of(spark, data)
    out = f"{resolve_output_folder(spark, out_dir)}/{FOLDER}"
    store = VersionedStore(spark, f"{out}/site_points")
    pages = tables.geo_pages.where(
        (col("layer_year") == layer_year) & (col("layer_name") == SITE_LAYER)
    )

    def read_or_seed_store() -> DataFrame:
        if not store.exists():
            store.overwrite(
                get_latest_points(tables.site_points).withColumn(
                    "page_id", lit(None).cast("bigint")
                )
            )
        return store.read()

    existing, incoming = run_concurrently(
        spark,
        read_or_seed_store,
        lambda: materialize(to_site_points(read_features(pages))),
    )
    latest_points = get_latest_site_points(incoming).selectExpr(
        "site", "x", "y", "point_id AS page_id"
    )
    candidates = latest_points.join(
        existing.selectExpr("site", "page_id AS stored_page"), "site", "left"
    )
    updates = materialize(
        candidates.where("stored_page IS NULL OR page_id >= stored_page").drop(
            "stored_page"
        )
    )
    invalid_points = incoming.where("problem IS NOT NULL").selectExpr(
        "page_id", "feature_no", "problem AS reason"
    )
    run_concurrently(
        spark,
        lambda: store.replace(updates, updates.select("site")),
        lambda: write_table(invalid_points, f"{out}/unusable_points"),
    )

    outcome = (
        when(col("old_x").isNull(), "inserted")
        .when(col("is_updated").isNull(), "kept")
        .when(
            expr("greatest(abs(x - old_x), abs(y - old_y))") < _MOVE_TOLERANCE_DEGREES,
            "confirmed",
        )
        .otherwise("moved")
    )
    return (
        store.read()
        .join(existing.selectExpr("site", "x AS old_x", "y AS old_y"), "site", "left")
        .join(updates.selectExpr("site", "true AS is_updated"), "site", "left")
        .select("site", "x", "y", outcome.alias("outcome"))
    )


def decode_topology(spark: SparkSession, data: Data) -> DataFrame:
    """Decode the TopoJSON boundaries into one row per polygon ring vertex."""
    rings = decode_rings(filter_topologies(Tables.of(spark, data).base_docs))
    return rings.selectExpr(
        "*", "posexplode(positions) AS (position, point)"
    ).selectExpr(
        *FEATURE_KEY,
        "polygon + 1 AS polygon_no",
        "ring + 1 AS ring_no",
        "position + 1 AS point_no",
        "municipality",
        "point[0] AS x",
        "point[1] AS y",
    )


def department_territories(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write the boundary shapes partitioned by department, matching on code or on the department property."""
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    shapes = territories_by_department(
        read_territories(tables.base_docs), tables.areas
    ).drop("department")
    stored = write_table(shapes, f"{out}/{FOLDER}/territories", ["dept"])
    return stored.select("dept", "feature_no", "municipality", "matched_by")
