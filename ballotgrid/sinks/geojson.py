"""Build newline-delimited GeoJSON features, so layers of any size can be written and read in parallel."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, when

from ballotgrid.functions.columns import ColumnOrName, to_column, record
from ballotgrid.functions.json import to_json_with_nulls


def point(x: ColumnOrName = "x", y: ColumnOrName = "y") -> Column:
    """Build a Point geometry from x and y coordinates."""
    return record({"type": lit("Point"), "coordinates": array(x, y)})


def to_multi_polygon(coordinates: ColumnOrName = "coordinates") -> Column:
    """Build a MultiPolygon geometry from an array of polygons, or null if `coordinates` is null."""
    geometry = record({"type": lit("MultiPolygon"), "coordinates": coordinates})
    return when(to_column(coordinates).isNotNull(), geometry)


def to_feature(
    geometry: Column,
    properties: Mapping[str, ColumnOrName],
    feature_id: ColumnOrName | None = None,
) -> Column:
    """Serialize a GeoJSON Feature to a JSON string, keeping null fields."""
    id_field = {} if feature_id is None else {"id": feature_id}
    feature = {
        "type": lit("Feature"),
        **id_field,
        "geometry": geometry,
        "properties": record(properties),
    }
    return to_json_with_nulls(record(feature))
