"""Map geography: area bounds, selector lists, mislocated sites and contiguous regions with the same winner."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ballotgrid.functions.keys import explode_area_levels
from ballotgrid.functions.text import normalize_name
from ballotgrid.model import FIRST_ROUND, GOVERNOR
from ballotgrid.operators.containment import join_points_to_polygons, slice_polygons
from ballotgrid.operators.frames import bounds, hull_centroid
from ballotgrid.operators.geography import get_latest_points, build_selector_lists
from ballotgrid.operators.regions import label_regions
from ballotgrid.operators.results import join_sites
from ballotgrid.operators.turnout import get_site_locations
from ballotgrid.operators.votes import (
    filter_listed_contests,
    filter_by_round,
    roll_up_standings,
    compute_site_standings,
    with_winner,
)
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.sources.topojson import (
    TERRITORY_DOCUMENT,
    explode_arc_references,
    decode_rings,
    list_geometries,
    filter_topologies,
)
from ballotgrid.workspace import materialize_lookup


def map_frames(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the bounding box and centroid of the polling sites in each department, province and municipality."""
    area_key = ["area_level", "area_code"]
    levels = explode_area_levels(
        department="dept", province="province", municipality="municipality"
    )
    points = _get_geocoded_sites(Tables.of(spark, data)).select("x", "y", levels)
    return bounds(points, area_key).join(hull_centroid(points, area_key), area_key)


def area_selector_lists(spark: SparkSession, data: Data) -> DataFrame:
    """Build the map's province and municipality selector lists, labelled and in Spanish alphabetical order."""
    tables = Tables.of(spark, data)
    return build_selector_lists(tables.turnout, tables.areas)


def sites_outside_territory(spark: SparkSession, data: Data) -> DataFrame:
    """Find sites located outside their assigned municipality, along with the municipality that contains them.

    The map joins points to polygons by code only, so these sites affect the colour of a polygon they are not in.
    """
    tables = Tables.of(spark, data)
    polygon_slices = materialize_lookup(
        slice_polygons(
            decode_rings(filter_topologies(tables.base_docs, TERRITORY_DOCUMENT))
        )
    )
    return (
        join_points_to_polygons(_get_geocoded_sites(tables), polygon_slices)
        .groupBy("dept", "site", "municipality", "x", "y")
        .agg(
            F.min("found_in").alias("found_in"),
            expr("bool_or(found_in <=> municipality) AS is_home"),
        )
        .where("NOT is_home")
        .drop("is_home")
    )


def winner_regions(spark: SparkSession, data: Data) -> DataFrame:
    """Find the connected components of adjacent municipalities won by the same party in each first-round contest."""
    tables = Tables.of(spark, data)
    municipality_key = ["contest", "municipality"]
    tallies = filter_listed_contests(
        filter_by_round(tables.tallies, FIRST_ROUND), tables.contests
    )
    sites = join_sites(
        compute_site_standings(tallies),
        get_site_locations(filter_by_round(tables.turnout, FIRST_ROUND)),
    )
    winners = with_winner(roll_up_standings(sites, municipality_key)).where(
        col("winner").isNotNull()
    )
    winners = materialize_lookup(
        winners.select(
            *municipality_key, normalize_name("winner").alias("winner"), "winner_votes"
        )
    )

    borders = explode_arc_references(
        list_geometries(filter_topologies(tables.base_docs, TERRITORY_DOCUMENT))
    )
    region_window = Window.partitionBy("contest", "region_code")
    return label_regions(winners, borders, ["contest", "winner"]).select(
        *municipality_key,
        "winner",
        "region_code",
        count("*").over(region_window).cast("int").alias("region_size"),
        F.sum("winner_votes").over(region_window).alias("region_votes"),
    )


def _get_geocoded_sites(tables: Tables) -> DataFrame:
    """Return the geocoded sites of the first-round governor contest, which covers the whole country."""
    locations = get_site_locations(
        filter_by_round(tables.turnout, FIRST_ROUND, GOVERNOR)
    )
    return locations.join(get_latest_points(tables.site_points), "site")
