"""Parse TopoJSON boundary documents, in which adjacent polygons share their border *arcs*."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    flatten,
    from_json,
    get,
    inline,
    map_values,
    posexplode,
    size,
)

from ballotgrid.functions.columns import collect_in_order
from ballotgrid.functions.keys import normalize_code

# Name of the document containing the municipality boundaries.
TERRITORY_DOCUMENT = "municipios"

FEATURE_KEY = ["doc_name", "feature_no"]

_OBJECTS_SCHEMA = """objects map<string, struct<geometries array<struct<
    type string, arcs string, properties struct<municipio string, departamento string>>>>>"""
_ARCS_SCHEMA = "transform struct<scale array<double>, translate array<double>>, arcs array<array<array<double>>>"


def filter_topologies(base_docs: DataFrame, name: str | None = None) -> DataFrame:
    """Return the boundary documents, optionally filtered by name."""
    documents = base_docs.where(col("doc_kind") == "topology")
    return documents if name is None else documents.where(col("doc_name") == name)


def list_geometries(documents: DataFrame) -> DataFrame:
    """Return the geometries of each document's first object, with area codes and `polygons` as arc indexes."""
    first_object = get(map_values(from_json("body", _OBJECTS_SCHEMA)["objects"]), 0)
    polygons_expr = "CASE shape.type WHEN 'Polygon' THEN '[' || shape.arcs || ']' WHEN 'MultiPolygon' THEN shape.arcs END"
    return documents.select(
        "doc_name", posexplode(first_object["geometries"]).alias("position", "shape")
    ).select(
        "doc_name",
        (col("position") + 1).alias("feature_no"),
        normalize_code("shape.properties.municipio").alias("municipality"),
        normalize_code("shape.properties.departamento").alias("department"),
        from_json(expr(polygons_expr), "array<array<array<int>>>").alias("polygons"),
    )


def explode_arc_references(geometries: DataFrame) -> DataFrame:
    """Explode rings into one row per `step`, with the referenced `arc` index and an `is_reversed` flag."""
    return (
        geometries.selectExpr(
            *FEATURE_KEY, "municipality", "posexplode(polygons) AS (polygon, rings)"
        )
        .selectExpr("* EXCEPT (rings)", "posexplode(rings) AS (ring, indexes)")
        .selectExpr("* EXCEPT (indexes)", "posexplode(indexes) AS (step, index)")
        .selectExpr(
            "* EXCEPT (index)",
            "if(index < 0, ~index, index) AS arc",
            "index < 0 AS is_reversed",
        )
    )


def _decode_arcs(documents: DataFrame) -> DataFrame:
    """Decode each arc into absolute `positions`. If the document has a transform, arcs are quantized and delta-encoded."""
    cumulative_window = (
        Window.partitionBy("doc_name", "arc")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pair = col("pair")
    scale = col("transform.scale")
    translate = col("transform.translate")
    coords = [
        coalesce(
            F.sum(pair[axis]).over(cumulative_window) * scale[axis] + translate[axis],
            pair[axis],
        )
        for axis in (0, 1)
    ]
    return (
        documents.select("doc_name", inline(array(from_json("body", _ARCS_SCHEMA))))
        .selectExpr("doc_name", "transform", "posexplode(arcs) AS (arc, pairs)")
        .selectExpr(
            "doc_name", "transform", "arc", "posexplode(pairs) AS (position, pair)"
        )
        .withColumn("point", array(*coords))
        .groupBy("doc_name", "arc")
        .agg(collect_in_order("point", "position").alias("positions"))
    )


def decode_rings(documents: DataFrame) -> DataFrame:
    """Return `positions` per feature, `polygon` and `ring` (both 0-based), deduplicating points where arcs join."""
    oriented_arc = expr("if(is_reversed, reverse(positions), positions)")
    segment = F.slice(oriented_arc, expr("if(step = 0, 1, 2)"), size("positions"))
    return (
        explode_arc_references(list_geometries(documents))
        .join(_decode_arcs(documents), ["doc_name", "arc"])
        .repartition(*FEATURE_KEY)
        .groupBy(*FEATURE_KEY, "municipality", "polygon", "ring")
        .agg(flatten(collect_in_order(segment, "step")).alias("positions"))
    )


def read_territories(base_docs: DataFrame) -> DataFrame:
    """Read municipality boundaries as `feature_no`, `municipality`, `department` and MultiPolygon `coordinates`."""
    document = filter_topologies(base_docs, TERRITORY_DOCUMENT)
    multipolygons = (
        decode_rings(document)
        .groupBy(*FEATURE_KEY, "polygon")
        .agg(collect_in_order("positions", "ring").alias("rings"))
        .groupBy(*FEATURE_KEY)
        .agg(collect_in_order("rings", "polygon").alias("coordinates"))
    )
    return (
        list_geometries(document)
        .join(multipolygons, FEATURE_KEY, "left")
        .drop("doc_name", "polygons")
    )
