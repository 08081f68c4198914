"""Write results map layers as GeoJSON features per department, using the selected view options."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, lit

from ballotgrid.functions.columns import ColumnOrName, map_lookup
from ballotgrid.functions.keys import extract_dept_code, extract_province_code
from ballotgrid.functions.shares import detail_to_json, party_share
from ballotgrid.functions.text import normalize_name
from ballotgrid.model import COUNT_FIELDS, LEVEL_NAMES, RESULT_COUNTS
from ballotgrid.operators.geography import AreaFilter
from ballotgrid.sinks.datasets import write_lines
from ballotgrid.sinks.geojson import to_multi_polygon, point, to_feature
from ballotgrid.sources.topojson import read_territories
from ballotgrid.workspace import materialize

VOTE_COUNTS = [name for name in RESULT_COUNTS if name != "registered"]

# Properties common to all features, as published name -> source column.
_COMMON_FIELDS = {
    "municipio_codigo": "municipality",
    "municipio_nombre": "municipality_name",
    "provincia_codigo": "province",
    "provincia_nombre": "province_name",
    "departamento_codigo": "dept",
    "departamento": "dept_name",
    **COUNT_FIELDS,
    "validos": "valid_rate",
    "ganador_sigla": "winner",
    "partido_ganador_scope": "area_winner",
}


class MapView(NamedTuple):
    """User-selected map options: a `party` whose share is mapped, a `winner` to colour by, and an `area` filter.

    Publishing overwrites the entire layer, so each view needs its own output directory.
    """

    party: str | None = None
    winner: str | None = None
    area: AreaFilter = AreaFilter()

    def shown_winner(self, *candidates: ColumnOrName) -> Column:
        """Return the normalized name of the selected winner, falling back to the first non-null candidate."""
        return normalize_name(coalesce(lit(self.winner), *candidates))


def get_territory_shapes(base_docs: DataFrame, view: MapView) -> DataFrame:
    """Return the municipality shapes in the view's area, with `feature_id`, `province` and `dept` added."""
    code_cols = {
        "feature_id": concat(lit("territorio-"), "municipality"),
        "province": extract_province_code("municipality"),
        "dept": extract_dept_code("municipality"),
    }
    return read_territories(base_docs).withColumns(code_cols).where(view.area.test())


def with_rollup(shapes: DataFrame, rollups: DataFrame) -> DataFrame:
    """Left-join each shape to its area's rollup and derive the columns used by feature properties."""
    leader = get("detail", 0)
    derived_cols = {
        "area_winner": leader["party"],
        "winner_share": leader["share"],
        "valid_rate": col("valid_per_registered"),
    }
    return shapes.join(rollups, ["area_level", "area_code"], "left").withColumns(
        derived_cols
    )


def publish_sites(
    layer: DataFrame, view: MapView, path: str, **extra_properties: ColumnOrName
) -> None:
    """Write one Point feature per labelled site, adding `extra_properties` to the standard properties."""
    site_properties = {
        "codigo": "site",
        "codigo_hover": "site",
        "nivel": lit("recinto"),
        "recinto": "site_name",
    }
    feature = to_feature(
        point(),
        _build_feature_properties(
            site_properties | {"ganador": "scope_winner_share"} | extra_properties, view
        ),
    )
    write_lines(layer.withColumn("value", feature), path, ["dept"])


def publish_territories(
    shapes: DataFrame, view: MapView, path: str, partition_cols: list[str]
) -> DataFrame:
    """Write one MultiPolygon feature per labelled shape and return the shapes with their displayed `winner`."""
    layer = materialize(
        shapes.fillna(0, VOTE_COUNTS).withColumn(
            "winner", view.shown_winner("area_winner")
        )
    )
    properties = {
        "feature_id": "feature_id",
        "codigo_hover": "area_code",
        "nivel": map_lookup("area_level", LEVEL_NAMES),
        "nombre_territorio": "area_name",
        "ganador": "winner_share",
    }
    write_lines(
        layer.withColumn(
            "value",
            to_feature(
                to_multi_polygon(),
                _build_feature_properties(properties, view),
                "feature_id",
            ),
        ),
        path,
        partition_cols,
    )
    return layer


def _build_feature_properties(
    layer_properties: Mapping[str, ColumnOrName], view: MapView
) -> dict[str, ColumnOrName]:
    return {
        **layer_properties,
        **_COMMON_FIELDS,
        "invalido": 1 - col("valid_rate"),
        "partido": (
            lit(0.0) if view.party is None else party_share("detail", view.party)
        ),
        "partidos_detalle_json": detail_to_json("detail"),
    }
