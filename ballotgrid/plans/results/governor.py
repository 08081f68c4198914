"""The governor view: first-round results compacted to each department's top parties plus an "others" bucket."""

import json
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    from_json,
    lit,
    try_element_at,
)

from ballotgrid.functions.columns import record
from ballotgrid.functions.numbers import safe_divide, round_coord
from ballotgrid.model import FIRST_ROUND, GOVERNOR, RACE_KEY
from ballotgrid.operators.compaction import (
    TOP_PARTIES,
    compact_parties,
    display_order,
    slots_to_map,
    explode_slots,
    top_parties,
    with_compacted_winner,
    with_slots,
)
from ballotgrid.operators.frames import hull_centroid
from ballotgrid.operators.geography import get_latest_points, with_area_names
from ballotgrid.operators.labels import with_party_labels
from ballotgrid.operators.results import join_site_turnout
from ballotgrid.operators.votes import (
    filter_by_round,
    party_votes,
    roll_up_standings,
    compute_site_standings,
    compute_standings,
    with_winner,
)
from ballotgrid.sinks.datasets import write_lines, write_table
from ballotgrid.sinks.documents import (
    PAGE_SIZE,
    page_counts,
    paginate,
    to_keyed_json,
    write_documents,
)
from ballotgrid.sinks.geojson import point, to_feature
from ballotgrid.sources.published import is_published, list_parts, read_text
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import (
    materialize_lookup,
    materialize,
    resolve_output_folder,
    run_concurrently,
)

FOLDER = "governor_view"

# Published field names mapped to source columns, for shard records and GeoJSON features.
_SHARD_FIELDS = {
    "habilitados": "registered",
    "ganador": "winner",
    "recinto": "site_name",
    "municipio": "municipality_name",
    "x": "x",
    "y": "y",
}
_FEATURE_FIELDS = {
    "codigo": "site",
    "codigo_hover": "site",
    "recinto": "site_name",
    "municipio": "municipality_name",
    "departamento": "dept_name",
    "habilitados": "registered",
    "ganador": "winner",
}
_FEATURE_SCHEMA = """geometry struct<coordinates array<double>>, properties struct<codigo string,
    codigo_hover string, recinto string, municipio string, departamento string, habilitados bigint,
    ganador string>"""


def governor_site_view(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    top: Mapping[str, int] = TOP_PARTIES,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each geocoded site's votes for its department's top parties and "others", one row per slot.

    Publishes one shard per department, then the manifest, which lists each shard's files under
    `archivos`. Writing the manifest last ensures that all sites of a listed department are available.
    """
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    sites = materialize(_get_geocoded_sites(tables))
    departments = materialize_lookup(
        top_parties(roll_up_standings(sites, RACE_KEY), top)
    )
    compacted_sites = _round_coordinates(compact_parties(sites, departments))

    pages = paginate(
        compacted_sites, "site", page_counts(departments, ["dept"], page_size)
    )
    shards = to_keyed_json(
        pages,
        "site",
        record(_SHARD_FIELDS | {"resultados": slots_to_map()}),
        ["dept", "page"],
    )
    shard_parts, manifest = run_concurrently(
        spark,
        lambda: write_documents(shards, f"{out}/{FOLDER}/shards"),
        lambda: _build_manifest(tables, sites, departments),
    )
    _publish_manifest(manifest, shard_parts, out)
    return explode_slots(compacted_sites, col("slots"), "slot").select(
        "dept",
        "site",
        "slot",
        "party",
        "votes",
        "winner",
        "registered",
        "site_name",
        "municipality_name",
        "x",
        "y",
    )


def governor_manifest(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    top: Mapping[str, int] = TOP_PARTIES,
) -> DataFrame:
    """Publish and return each department's winner, votes for the top parties and "others", and map centre.

    Only geocoded sites are included, so the totals can differ from the official summary. The published
    manifest lists the shard files currently in the output folder.
    """
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    sites = materialize(
        _get_geocoded_sites(tables).select(*RACE_KEY, "ranking", "x", "y")
    )
    manifest = _build_manifest(
        tables, sites, top_parties(roll_up_standings(sites, RACE_KEY), top)
    )
    shards_dir = f"{out}/{FOLDER}/shards"
    _publish_manifest(
        manifest,
        list_parts(spark, shards_dir) if is_published(spark, shards_dir) else [],
        out,
    )
    return explode_slots(manifest, col("slots"), "slot").select(
        "dept", "slot", "party", "votes", "dept_name", "winner", "centre_x", "centre_y"
    )


def site_geojson_export(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Export the view's sites as GeoJSON points partitioned by department, then read them back and return them."""
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    sites = with_area_names(
        _round_coordinates(_get_geocoded_sites(tables)), tables.areas, "department"
    )
    features = sites.withColumn("dept_name", coalesce("dept_name", "dept")).select(
        "dept", to_feature(point(), _FEATURE_FIELDS).alias("value")
    )
    write_lines(features, f"{out}/{FOLDER}/features", ["dept"])
    stored_features = read_text(
        spark, f"{out}/{FOLDER}/features", "dept string", whole_files=False
    )
    property_exprs = {
        col_name: f"feature.properties.{field} AS {col_name}"
        for field, col_name in _FEATURE_FIELDS.items()
    }
    return stored_features.withColumn(
        "feature", from_json("value", _FEATURE_SCHEMA, {"mode": "FAILFAST"})
    ).selectExpr(
        "dept",
        *property_exprs.values(),
        "feature.geometry.coordinates[0] AS x",
        "feature.geometry.coordinates[1] AS y",
        "value AS feature_json",
    )


def department_legend(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    top: Mapping[str, int] = TOP_PARTIES,
) -> DataFrame:
    """Write and return each department's map legend: the manifest's parties with their shares and labels."""
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    departments = with_slots(
        top_parties(roll_up_standings(_get_geocoded_sites(tables), RACE_KEY), top)
    )
    return write_table(
        _build_legend(tables, departments, ["dept"]), f"{out}/{FOLDER}/legend"
    )


def top_parties_legend(
    spark: SparkSession, data: Data, top: Mapping[str, int] = TOP_PARTIES
) -> DataFrame:
    """Return compacted site results in display order ("others" last) with label, candidate, colour and photo."""
    tables = Tables.of(spark, data)
    return _build_legend(tables, _compact_site_standings(tables, top), ["dept", "site"])


def compacted_winners(
    spark: SparkSession, data: Data, top: Mapping[str, int] = TOP_PARTIES
) -> DataFrame:
    """Return each site's winner after grouping minor parties into an "others" bucket, which can itself win."""
    sites = with_compacted_winner(_compact_site_standings(Tables.of(spark, data), top))
    other_votes = element_at("slots", -1)["votes"]
    return sites.select(
        "dept",
        "site",
        "compacted_winner",
        "winner_votes",
        other_votes.alias("other_votes"),
    )


def _get_geocoded_sites(tables: Tables) -> DataFrame:
    """Return the sites that have turnout, tallies and coordinates, each with its winner among all parties."""
    turnout, tallies = (
        filter_by_round(df, FIRST_ROUND, GOVERNOR)
        for df in (tables.turnout, tables.tallies)
    )
    sites = join_site_turnout(turnout, compute_site_standings(tallies), "inner").join(
        get_latest_points(tables.site_points), "site"
    )
    return with_winner(sites).select(
        *RACE_KEY, "site", "valid_votes", "ranking", *_SHARD_FIELDS.values()
    )


def _compact_site_standings(tables: Tables, top: Mapping[str, int]) -> DataFrame:
    tallies = filter_by_round(tables.tallies, FIRST_ROUND, GOVERNOR)
    race_votes = materialize_lookup(party_votes(tallies, RACE_KEY))
    return compact_parties(
        compute_site_standings(tallies, race_votes),
        top_parties(compute_standings(race_votes, RACE_KEY), top),
    )


def _build_legend(tables: Tables, units: DataFrame, key_cols: list[str]) -> DataFrame:
    entries = explode_slots(units, display_order(), "place").withColumn(
        "share", safe_divide("votes", "valid_votes")
    )
    labelled = with_party_labels(entries, tables.party_labels)
    return labelled.select(
        *key_cols,
        "place",
        "party",
        "votes",
        "share",
        "party_label",
        "candidate",
        "color",
        "photo",
    )


def _round_coordinates(sites: DataFrame) -> DataFrame:
    return sites.withColumns({"x": round_coord("x"), "y": round_coord("y")})


def _build_manifest(
    tables: Tables, sites: DataFrame, departments: DataFrame
) -> DataFrame:
    entries = with_winner(with_slots(departments)).join(
        hull_centroid(sites, ["dept"]), "dept"
    )
    return materialize_lookup(with_area_names(entries, tables.areas, "department"))


def _publish_manifest(
    manifest: DataFrame, shard_parts: list[dict[str, str]], out: str
) -> None:
    files_by_dept = defaultdict(list)
    for part in shard_parts:
        files_by_dept[part["dept"]].append(f"shards/{part['file']}")
    shard_files = try_element_at(
        from_json(lit(json.dumps(files_by_dept)), "map<string, array<string>>"), "dept"
    )
    entry_fields = {
        "nombre": "dept_name",
        "center": array("centre_x", "centre_y"),
        "partidos": slots_to_map(),
        "ganador": "winner",
        "archivos": coalesce(shard_files, array()),
    }
    write_documents(
        to_keyed_json(manifest, "dept", record(entry_fields)),
        f"{out}/{FOLDER}/manifest",
    )
