"""Point-in-polygon spatial join, implemented as an equi-join on latitude bands.

Uses ray casting: a point is inside a ring if an eastward ray from it crosses the ring an odd number of
times. The ray can only cross edges at the point's latitude, so polygons are sliced into bands and each
point is tested only against the few edges in its band.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    sequence,
    size,
    struct,
)

from ballotgrid.functions.columns import ColumnOrName, to_column

# About five kilometres.
BAND_DEGREES = 0.05


def _latitude_band(y: ColumnOrName) -> Column:
    return floor(to_column(y) / BAND_DEGREES)


def slice_polygons(rings_df: DataFrame) -> DataFrame:
    """Return one row per polygon and `band`, with its `west` and `east` bounds and its `rings`' edges in that band."""
    slice_key = ["feature_no", "municipality", "polygon", "band"]
    ring_struct = struct("ring", "edges")
    # Connect the last vertex to the first so that unclosed rings are closed.
    edges_expr = """transform(positions, (position, index) -> struct(
        position[0] AS x1, position[1] AS y1,
        positions[(index + 1) % size(positions)][0] AS x2, positions[(index + 1) % size(positions)][1] AS y2))"""
    return (
        rings_df.selectExpr("* EXCEPT (positions)", f"inline({edges_expr})")
        .where("y1 <> y2")
        .withColumn(
            "band", explode(sequence(_latitude_band("y1"), _latitude_band("y2")))
        )
        .groupBy(*slice_key, "ring")
        .agg(
            expr("min(least(x1, x2)) AS west"),
            expr("max(greatest(x1, x2)) AS east"),
            expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
        )
        .groupBy(*slice_key)
        .agg(
            F.min("west").alias("west"),
            F.max("east").alias("east"),
            collect_list(ring_struct).alias("rings"),
        )
        .selectExpr("municipality AS found_in", "band", "west", "east", "rings")
    )


def join_points_to_polygons(points_df: DataFrame, slices_df: DataFrame) -> DataFrame:
    """Return one row per point and containing polygon, with the polygon's code as `found_in`.

    A point that is outside all polygons, or only inside a hole, gets one row with a null `found_in`.
    """
    x, y = col("x"), col("y")

    def intersects_ray(edge: Column) -> Column:
        intersection_x = edge["x1"] + (y - edge["y1"]) * (edge["x2"] - edge["x1"]) / (
            edge["y2"] - edge["y1"]
        )
        return ((edge["y1"] > y) != (edge["y2"] > y)) & (x < intersection_x)

    containing_rings = F.filter(
        "rings", lambda ring: size(F.filter(ring["edges"], intersects_ray)) % 2 == 1
    )
    in_outer_ring_only = containing_rings["ring"] == array(lit(0))
    join_condition = (
        (_latitude_band(y) == col("band"))
        & x.between(col("west"), col("east"))
        & in_outer_ring_only
    )
    return points_df.join(slices_df, join_condition, "left").select(
        *points_df.columns, "found_in"
    )
