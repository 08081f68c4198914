"""Jobs that publish the results map layers as GeoJSON features per department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, when

from ballotgrid.functions.numbers import invalid_rate, coalesce_zero, safe_divide
from ballotgrid.functions.shares import party_detail, sparse_shares
from ballotgrid.model import GOVERNOR, MAYOR, RESULT_COUNTS
from ballotgrid.operators.geography import with_area_names
from ballotgrid.operators.reshape import cross_join_dimension
from ballotgrid.operators.results import summarize_scopes
from ballotgrid.operators.rollups import (
    compute_area_winners,
    explode_by_level,
    rollup_results,
    with_area_winner,
)
from ballotgrid.operators.votes import filter_by_contest
from ballotgrid.plans.results import first_round
from ballotgrid.sinks.layers import (
    MapView,
    publish_sites,
    publish_territories,
    get_territory_shapes,
    with_rollup,
)
from ballotgrid.sources.bundles import (
    entries_with_shares,
    parse_bundles,
    scope_leader_with_tie_flag,
    scope_leader,
)
from ballotgrid.sources.published import is_published, read_summaries
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import (
    materialize_lookup,
    materialize,
    create_empty_df,
    resolve_output_folder,
)

FOLDER = "layers"

DEFAULT_MAP_VIEW = MapView()


def site_layer(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    contest: str = GOVERNOR,
    level: str = "province",
    view: MapView = DEFAULT_MAP_VIEW,
) -> DataFrame:
    """Publish labelled site points for a department-level contest, with the site and area winners.

    `level` sets the area to the site's province or municipality. The area winner is recomputed from its sites.
    """
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    entries = _read_contest_entries(tables, contest).withColumn(
        "dept_leader", scope_leader("dept")
    )
    entries = materialize(entries.drop("scope_leaders", "electorate"))
    winners = materialize_lookup(compute_area_winners(entries, [level]))
    sites = with_area_winner(
        explode_by_level(entries, [level]), winners, col("dept_leader")
    )
    return _publish_site_layer(
        sites, tables, view, f"{out}/{FOLDER}/sites/contest={contest}"
    )


def municipal_site_layer(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    contest: str = MAYOR,
    view: MapView = DEFAULT_MAP_VIEW,
) -> DataFrame:
    """Publish labelled site points for a municipality-level contest, with the site and published municipal winners.

    `winner_source` is `summary` if the municipal winner comes from a first-round summary in the output folder, or
    `shares` if it falls back to the site's bundle. Bundle shares are rounded, so a tie (`tied_shares`) has no winner.
    """
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    summaries = create_empty_df(spark, "contest string, scope string, winner string")
    if is_published(spark, f"{out}/{first_round.FOLDER}/municipalities"):
        summaries = materialize_lookup(
            read_summaries(spark, f"{out}/{first_round.FOLDER}", "municipality")
        )
    summaries = filter_by_contest(summaries, contest).selectExpr(
        "scope AS municipality", "struct(winner) AS summary"
    )

    has_summary = col("summary").isNotNull()
    leader = scope_leader_with_tie_flag("municipality")
    winner = when(has_summary, col("summary.winner")).when(
        ~leader["is_tied"], leader["party"]
    )
    source = (
        when(has_summary, "summary")
        .when(leader["is_tied"], "tied_shares")
        .when(leader.isNotNull(), "shares")
    )
    sites = _read_contest_entries(tables, contest).join(
        summaries, "municipality", "left"
    )
    sites = sites.withColumns({"area_winner": winner, "winner_source": source}).drop(
        "scope_leaders", "summary"
    )
    path = f"{out}/{FOLDER}/sites/contest={contest}"
    return _publish_site_layer(
        materialize(sites.drop("electorate")),
        tables,
        view,
        path,
        ganador_fuente="winner_source",
    )


def territory_layer(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    contest: str = GOVERNOR,
    view: MapView = DEFAULT_MAP_VIEW,
) -> DataFrame:
    """Publish each municipality shape for a department-level contest, once per rollup level (municipality, province).

    Shapes are not dissolved, and those without an area name are dropped.
    """
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    area_key = ["area_level", "area_code"]
    rollups = rollup_results(_read_contest_entries(tables, contest))
    shapes = explode_by_level(_get_labelled_territories(tables, view)).join(
        tables.areas.select(*area_key, "area_name"), area_key
    )
    path = f"{out}/{FOLDER}/territories/contest={contest}"
    layer = publish_territories(
        with_rollup(shapes, rollups), view, path, ["area_level", "dept"]
    )
    metric_cols = [
        "registered",
        "valid_votes",
        "valid_per_registered",
        "winner",
        "winner_share",
    ]
    return layer.select(
        "area_level", "feature_no", "feature_id", "area_code", "area_name", *metric_cols
    )


def municipal_territory_layer(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    view: MapView = DEFAULT_MAP_VIEW,
) -> DataFrame:
    """Publish each named municipality's shape with its first-round summary for every municipality-level contest."""
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    contests = tables.contests.where(col("scope_level") == "municipality")
    scopes = summarize_scopes(
        first_round.scoped_sites(tables.replacing(contests=contests))
    )
    summaries = scopes.withColumn("detail", sparse_shares()).selectExpr(
        "contest",
        "scope AS area_code",
        *RESULT_COUNTS,
        "valid_rate",
        "winner AS area_winner",
        "winner_share",
        "detail",
    )
    territories = (
        _get_labelled_territories(tables, view)
        .withColumn("area_name", col("municipality_name"))
        .dropna(subset=["area_name"])
    )
    shapes = cross_join_dimension(
        explode_by_level(territories, ["municipality"]), contests, "contest"
    )

    layer = publish_territories(
        shapes.join(summaries, ["contest", "area_code"], "left"),
        view,
        f"{out}/{FOLDER}/municipal_territories",
        ["contest", "dept"],
    )
    metric_cols = [
        "valid_votes",
        "cast_votes",
        "registered",
        "valid_rate",
        "winner",
        "winner_share",
    ]
    return layer.select(
        "contest", "feature_no", "feature_id", "municipality", "area_name", *metric_cols
    )


def _read_contest_entries(tables: Tables, contest: str) -> DataFrame:
    return entries_with_shares(
        parse_bundles(filter_by_contest(tables.map_bundles, contest))
    )


def _with_geography_labels(df: DataFrame, tables: Tables) -> DataFrame:
    return with_area_names(df, tables.areas, "municipality", "province", "department")


def _get_labelled_territories(tables: Tables, view: MapView) -> DataFrame:
    return _with_geography_labels(get_territory_shapes(tables.base_docs, view), tables)


def _publish_site_layer(
    sites: DataFrame, tables: Tables, view: MapView, path: str, **extra_properties: str
) -> DataFrame:
    visible_sites = (
        sites.dropna(subset=["x", "y"])
        .where(view.area.test())
        .withColumn("detail", party_detail())
    )
    derived_cols = {
        "registered": coalesce_zero("registered"),
        "winner": view.shown_winner(get("detail", 0)["party"], "area_winner"),
        "valid_rate": safe_divide("valid_votes", "cast_votes"),
        "invalid_rate": invalid_rate("valid_votes", "cast_votes"),
    }
    layer = _with_geography_labels(visible_sites, tables).withColumns(derived_cols)
    publish_sites(layer, view, path, **extra_properties)
    label_cols = [
        "site_name",
        "municipality",
        "municipality_name",
        "province_name",
        "dept_name",
    ]
    metric_cols = [
        "registered",
        "valid_votes",
        "cast_votes",
        "invalid_rate",
        "winner",
        "area_winner",
    ]
    return layer.select(
        "bundle_id",
        "site",
        *label_cols,
        *metric_cols,
        "x",
        "y",
        *extra_properties.values(),
    )
