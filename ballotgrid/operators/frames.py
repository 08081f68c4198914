"""Bounding boxes and centroids for positioning a map view around a set of points."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, pandas_udf

from ballotgrid.functions.numbers import round_coord
from ballotgrid.operators.condense import reduce_to_matrices


def bounds(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the number of `sites` and the bounding box of `x` and `y` for each group."""
    bbox_aggs = [
        expr(f"{func}({axis}) AS {func}_{axis}")
        for func in ("min", "max")
        for axis in ("x", "y")
    ]
    return points.groupBy(*group_cols).agg(count("*").alias("sites"), *bbox_aggs)


def hull_centroid(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the area centroid of each group's convex hull as `centre_x` and `centre_y`.

    Unlike the mean of the points, this is not biased towards a city with many sites. A single point
    is its own centroid, and collinear points yield the midpoint of their two endpoints.
    """

    @pandas_udf("x double, y double")
    def centroid_udf(hulls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_polygon_centroid(hull) for hull in hulls], columns=["x", "y"]
        )

    hulls = reduce_to_matrices(
        points.withColumn("vector", array("x", "y")), group_cols, convex_hull
    )
    centroids = hulls.select(*group_cols, centroid_udf("matrix").alias("centre"))
    return centroids.select(
        *group_cols,
        round_coord("centre.x").alias("centre_x"),
        round_coord("centre.y").alias("centre_y"),
    )


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Return the convex hull's vertices in counter-clockwise order (Andrew's monotone chain)."""
    points = np.unique(points, axis=0)
    if len(points) < 3:
        return points
    return np.vstack([_lower_hull(points)[:-1], -_lower_hull(-points[::-1])[:-1]])


def _lower_hull(points: np.ndarray) -> np.ndarray:
    # A lower hull vertex is a running minimum of y from the left or the right, which rules out most points.
    y = points[:, 1]
    is_candidate = (y == np.minimum.accumulate(y)) | (
        y == np.minimum.accumulate(y[::-1])[::-1]
    )
    chain: list[list[float]] = []
    for point in points[is_candidate].tolist():
        while len(chain) > 1 and not _turns_left(*chain[-2], *chain[-1], *point):
            chain.pop()
        chain.append(point)
    return np.array(chain)


def _turns_left(*coords: float) -> bool:
    """Test for a left turn. Exact even for nearly collinear points, so the hull does not depend on batching."""
    ax, ay, bx, by, cx, cy = coords
    left = (bx - ax) * (cy - ay)
    right = (by - ay) * (cx - ax)
    if abs(left - right) > 1e-14 * (abs(left) + abs(right)):
        return left > right
    ax, ay, bx, by, cx, cy = map(Fraction, coords)
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)


def _polygon_centroid(hull: Sequence[Sequence[float]]) -> np.ndarray:
    """Compute the centroid with the shoelace formula, using fractions to avoid cancellation error on thin hulls."""
    vertices = np.array([[Fraction(x), Fraction(y)] for x, y in hull])
    if len(vertices) < 3:
        return (vertices.sum(axis=0) / len(vertices)).astype(float)
    next_vertices = np.roll(vertices, -1, axis=0)
    cross_products = (
        vertices[:, 0] * next_vertices[:, 1] - next_vertices[:, 0] * vertices[:, 1]
    )
    return (
        cross_products @ (vertices + next_vertices) / (3 * cross_products.sum())
    ).astype(float)
