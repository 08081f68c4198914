"""Parse raw GeoJSON pages from a map service.

All geometry types are normalized to one `coordinates` schema: an array of parts, each an array of
rings or lines, each an array of positions. A point is one part with one line of one position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    from_json,
    get,
    lit,
    repeat,
    struct,
    transform,
    when,
)

from ballotgrid.functions.columns import evaluate_once, map_lookup
from ballotgrid.functions.json import parse_json_strict
from ballotgrid.functions.keys import site_key
from ballotgrid.functions.numbers import coalesce_zero, whole_number

PAGE_KEY = ["layer_year", "layer_name", "page_id"]
FEATURE_SCHEMA = """layer_year int, layer_name string, page_id bigint, problem string, feature_no int,
    asiento bigint, recinto bigint, municipio string, geometry_type string,
    coordinates array<array<array<array<double>>>>"""

_PAGE_SCHEMA = """struct<features array<struct<
    geometry struct<type string, coordinates string>,
    properties struct<IdLoc string, Reci string, C_UT string>>>>"""
# Nesting levels to add to each GeoJSON type to match the depth of a MultiPolygon.
_MISSING_NESTING_LEVELS = {
    "Point": 3,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 1,
    "Polygon": 1,
    "MultiPolygon": 0,
}


def read_features(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per feature, with renamed key fields and normalized geometry.

    A page that is malformed or has no feature list yields one row with only its key and a `problem`.
    """
    missing_levels = map_lookup("feature.geometry.type", _MISSING_NESTING_LEVELS)
    coordinates_json = concat(
        repeat(lit("["), missing_levels),
        "feature.geometry.coordinates",
        repeat(lit("]"), missing_levels),
    )
    problem_expr = "CASE WHEN page IS NULL THEN 'not_object' WHEN page.features IS NULL THEN 'no_features' END AS problem"
    return (
        pages.select(
            *PAGE_KEY,
            evaluate_once(parse_json_strict("body", _PAGE_SCHEMA)).alias("page"),
        )
        .selectExpr(
            *PAGE_KEY,
            problem_expr,
            "posexplode(coalesce(page.features, array(NULL))) AS (position, feature)",
        )
        .select(
            *PAGE_KEY,
            "problem",
            expr("if(problem IS NULL, position + 1, NULL) AS feature_no"),
            whole_number("feature.properties.IdLoc").alias("asiento"),
            whole_number("feature.properties.Reci").alias("recinto"),
            col("feature.properties.C_UT").alias("municipio"),
            col("feature.geometry.type").alias("geometry_type"),
            from_json(coordinates_json, "array<array<array<array<double>>>>").alias(
                "coordinates"
            ),
        )
    )


def geometry_metrics() -> list[Column]:
    """Return columns for a feature's `rings` and `positions` counts and its bounding box."""
    lines = flatten("coordinates")
    positions = flatten(lines)
    x = transform(positions, lambda point: get(point, 0))
    y = transform(positions, lambda point: get(point, 1))
    return [
        coalesce_zero(
            when(col("geometry_type").endswith("Polygon"), array_size(lines))
        ).alias("rings"),
        coalesce_zero(array_size(positions)).alias("positions"),
        array_min(x).alias("min_x"),
        array_min(y).alias("min_y"),
        array_max(x).alias("max_x"),
        array_max(y).alias("max_y"),
    ]


def to_site_points(features: DataFrame) -> DataFrame:
    """Add `site`, `x` and `y` to the features of a site layer, setting `problem` if any of them is null."""
    position_expr = "if(geometry_type = 'Point', coordinates[0][0][0], NULL)"
    points = features.withColumns(
        {
            "site": site_key("asiento", "recinto"),
            "x": expr(f"get({position_expr}, 0)"),
            "y": expr(f"get({position_expr}, 1)"),
        }
    )
    validation_error = expr(
        "CASE WHEN site IS NULL THEN 'no_key' WHEN x IS NULL OR y IS NULL THEN 'no_point' END"
    )
    validated = points.withColumn("problem", coalesce("problem", validation_error))
    return validated.drop("municipio", "geometry_type", "coordinates")


def get_latest_site_points(points: DataFrame) -> DataFrame:
    """Return the latest valid point for each site, ordered by `page_id` and then `feature_no`."""
    latest = F.max(struct("page_id", "feature_no", "x", "y")).alias("last")
    return (
        points.where("problem IS NULL")
        .groupBy("site", "asiento", "recinto")
        .agg(latest)
        .selectExpr(
            "site",
            "last.page_id AS point_id",
            "asiento AS locality",
            "recinto AS site_no",
            "last.x",
            "last.y",
        )
    )
