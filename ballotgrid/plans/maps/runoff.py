"""Runoff map layers, built only from the published runoff documents and the boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, greatest, lit, when

from ballotgrid.functions.keys import extract_province_code
from ballotgrid.functions.shares import party_detail
from ballotgrid.model import GOVERNOR
from ballotgrid.operators.geography import AreaFilter, with_area_names
from ballotgrid.operators.rollups import (
    ROLLUP_LEVELS,
    compute_area_winners,
    explode_by_level,
    rollup_results,
)
from ballotgrid.plans.results import runoff
from ballotgrid.sinks.layers import (
    VOTE_COUNTS,
    MapView,
    publish_sites,
    publish_territories,
    get_territory_shapes,
    with_rollup,
)
from ballotgrid.sources.published import (
    read_municipality_names,
    read_sites_with_shares,
    read_summaries,
)
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import (
    frees_scratch,
    materialize_lookup,
    materialize,
    resolve_output_folder,
)

FOLDER = f"{runoff.FOLDER}/layers"


def runoff_site_layer(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    level: str = "province",
    province: str | None = None,
    municipality: str | None = None,
    party: str | None = None,
) -> DataFrame:
    """Publish the runoff point layer with each site's winner, its areas' winners and the department winner's share.

    Missing runoff documents are published first. Features show the winner of the site's `level`
    (`municipality`, `province` or `department`) and the share of `party`. A site without coordinates or outside the
    selected `province` and `municipality` has no feature, but still counts towards its areas' winners.
    """
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    area_winner_col = {
        "department": "scope_winner",
        **{level_name: f"{level_name}_winner" for level_name in ROLLUP_LEVELS},
    }[level]
    folder = runoff.published_folder(spark, tables, out)
    sites = materialize(_read_published_sites(spark, folder))

    summaries = read_summaries(spark, folder, "department").selectExpr(
        "dept", "winner AS scope_winner"
    )
    winners = materialize_lookup(compute_area_winners(sites))
    view = MapView(party, area=AreaFilter(None, province, municipality))
    layer = (
        sites.dropna(subset=["x", "y"])
        .where(view.area.test())
        .join(materialize_lookup(summaries), "dept", "left")
    )
    for level_name in ROLLUP_LEVELS:
        level_winners = winners.where(col("area_level") == level_name).selectExpr(
            f"area_code AS {level_name}", "area_winner"
        )
        winner = coalesce("area_winner", "scope_winner")
        layer = (
            layer.join(level_winners, level_name, "left")
            .withColumn(f"{level_name}_winner", winner)
            .drop("area_winner")
        )
    layer = _with_geography_labels(layer, tables, folder).withColumns(
        {"detail": party_detail(), "area_winner": col(area_winner_col)}
    )
    layer = layer.withColumn(
        "winner", view.shown_winner(get("detail", 0)["party"], "province_winner")
    )

    publish_sites(layer, view, f"{out}/{FOLDER}/sites")
    result_cols = [
        "valid_votes",
        "valid_rate",
        "scope_winner",
        "scope_winner_share",
        "winner",
    ]
    return layer.select(
        "dept",
        "site",
        "municipality",
        *result_cols,
        "province_winner",
        "municipality_winner",
        "x",
        "y",
    )


@frees_scratch
def runoff_territory_layer(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    level: str | None = None,
    province: str | None = None,
    municipality: str | None = None,
    party: str | None = None,
) -> DataFrame:
    """Publish municipality shapes with runoff results at municipality and province level, or only at `level`.

    Missing runoff documents are published first. Departments without a runoff and unnamed areas are
    excluded. Selecting a `province` or `municipality` filters the shapes without affecting the aggregates.
    """
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    folder = runoff.published_folder(spark, tables, out)
    sites = materialize(_read_published_sites(spark, folder))
    view = MapView(party, area=AreaFilter(None, province, municipality))

    shapes = get_territory_shapes(tables.base_docs, view).join(
        sites.select("dept").distinct(), "dept"
    )
    area_name = when(col("area_level") == "province", col("province_name")).otherwise(
        col("municipality_name")
    )
    labelled_shapes = explode_by_level(
        _with_geography_labels(shapes, tables, folder),
        [level] if level else ROLLUP_LEVELS,
    ).withColumn("area_name", area_name)
    shapes_with_results = with_rollup(
        labelled_shapes.dropna(subset=["area_name"]), rollup_results(sites)
    )
    layer = publish_territories(
        shapes_with_results, view, f"{out}/{FOLDER}/territories", ["area_level", "dept"]
    )
    result_cols = [
        "registered",
        "valid_votes",
        "cast_votes",
        "valid_per_registered",
        "winner",
        "winner_share",
    ]
    return layer.select(
        "area_level", "feature_no", "feature_id", "area_code", "area_name", *result_cols
    )


def _read_published_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Read published sites that have a municipality. Negative counts become 0 and a negative `electorate` null."""
    cleaned_cols = {
        **{col_name: greatest(col_name, lit(0)) for col_name in VOTE_COUNTS},
        "electorate": when(col("registered") >= 0, col("registered")),
        "province": extract_province_code("municipality"),
        "contest": lit(GOVERNOR),
    }
    return (
        read_sites_with_shares(spark, folder, "dept")
        .dropna(subset=["municipality"])
        .withColumns(cleaned_cols)
    )


def _with_geography_labels(df: DataFrame, tables: Tables, folder: str) -> DataFrame:
    labelled = df.join(
        materialize_lookup(read_municipality_names(tables.spark, folder)),
        "municipality",
        "left",
    )
    return with_area_names(labelled, tables.areas, "province", "department")
