"""Tables derived from the published documents: sites, party lists and area rollups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    posexplode,
    when,
)

from ballotgrid.functions.columns import evaluate_once
from ballotgrid.functions.keys import extract_dept_code, extract_province_code
from ballotgrid.functions.numbers import safe_divide
from ballotgrid.functions.shares import (
    detail_from_json,
    detail_to_json,
    party_detail,
    party_share,
)
from ballotgrid.model import RESULT_COUNTS
from ballotgrid.operators.extracts import select_department_units, trim_party_lists
from ballotgrid.operators.geography import AreaFilter, get_area_names
from ballotgrid.operators.labels import with_party_colors
from ballotgrid.operators.reshape import cross_join_dimension
from ballotgrid.operators.rollups import (
    AREA_KEY,
    ROLLUP_LEVELS,
    compute_area_winners,
    explode_by_level,
    rollup_results,
    rollup_turnout,
    with_area_winner,
)
from ballotgrid.operators.votes import filter_listed_contests
from ballotgrid.sinks.datasets import repartition_for_write, write_table
from ballotgrid.sources.bundles import (
    entries_with_shares,
    parse_bundles,
    read_entries,
    scope_leader,
    scopes_with_shares,
    unreadable_documents,
)
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import materialize_lookup, materialize, resolve_output_folder

FOLDER = "published"

# Default party and area filters for the strength map. Municipality 20101 is the capital.
DEFAULT_PARTY = "UNION ZAFREL"
DEFAULT_SELECTIONS = {
    "all": AreaFilter(),
    "province": AreaFilter(province="201"),
    "municipality": AreaFilter(province="201", municipality="20101"),
}


def read_bundle_sites(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Read published sites as typed rows with cleaned counts and ballot rates, and report unreadable documents."""
    bundles = Tables.of(spark, data).map_bundles
    out = resolve_output_folder(spark, out_dir)
    write_table(unreadable_documents(bundles), f"{out}/{FOLDER}/unreadable_documents")
    location_cols = ["site_name", "municipality", "province", "dept"]
    rate_cols = [
        safe_divide(f"{vote_type}_votes", "cast_votes").alias(f"{vote_type}_rate")
        for vote_type in ("blank", "null")
    ]
    return read_entries(bundles).select(
        "bundle_id",
        "site",
        "contest",
        *location_cols,
        *RESULT_COUNTS,
        *rate_cols,
        "x",
        "y",
    )


def area_turnout_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate published site counts by province and municipality, with valid votes per registered voter."""
    areas = rollup_turnout(read_entries(Tables.of(spark, data).map_bundles))
    return areas.select(*AREA_KEY, "entries", *RESULT_COUNTS, "valid_per_registered")


def area_share_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Rank parties per province and municipality by votes reconstructed from the sites' rounded shares."""
    areas = rollup_results(_parse_bundle_entries(Tables.of(spark, data).map_bundles))
    parties = areas.select(*AREA_KEY, posexplode("detail").alias("position", "item"))
    return parties.selectExpr(
        *AREA_KEY,
        "item.party",
        "item.votes",
        "item.share",
        "position + 1 AS party_rank",
    )


def area_winner_at_site(spark: SparkSession, data: Data) -> DataFrame:
    """Return the winners of each published site's province and municipality, for department-level contests.

    Areas without votes fall back to the department's leading party.
    """
    tables = Tables.of(spark, data)
    dept_contests = tables.contests.where(col("scope_level") == "department")
    entries = _parse_bundle_entries(
        filter_listed_contests(tables.map_bundles, dept_contests)
    )
    dept_leader = scope_leader("dept").alias("dept_leader")
    entries = materialize(
        entries.select(
            "bundle_id",
            "site",
            "contest",
            *ROLLUP_LEVELS,
            "valid_votes",
            "shares",
            dept_leader,
        )
    )
    sites = with_area_winner(
        explode_by_level(entries),
        materialize_lookup(compute_area_winners(entries)),
        col("dept_leader"),
    )
    return sites.select(
        "bundle_id",
        "site",
        "area_level",
        "contest",
        "area_code",
        "area_winner",
        "winner_source",
    )


def site_party_detail(spark: SparkSession, data: Data) -> DataFrame:
    """Return each published site's popup party list, ranked by descending share, with votes and colours.

    The list is round-tripped through JSON, just as it is when stored in a map feature.
    """
    tables = Tables.of(spark, data)
    serialized = _parse_bundle_entries(tables.map_bundles).withColumn(
        "text", evaluate_once(detail_to_json(party_detail()))
    )
    items = serialized.select(
        "bundle_id",
        "site",
        posexplode(detail_from_json("text")).alias("position", "item"),
    )
    return with_party_colors(
        items.selectExpr("bundle_id", "site", "position + 1 AS place", "item.*"),
        tables.party_labels,
    )


def department_share_extract(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write site and scope extracts partitioned by department and contest, and return their party shares."""
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    units = _build_department_units(parse_bundles(tables.map_bundles), tables.areas)
    partition_cols = ["dept", "contest"]
    extracts = write_table(
        repartition_for_write(units, partition_cols),
        f"{out}/{FOLDER}/extracts",
        partition_cols,
    )
    return extracts.select("*", inline("shares")).select(
        "bundle_id", "unit_level", "unit_code", "party", "contest", "dept", "share"
    )


def active_parties(spark: SparkSession, data: Data) -> DataFrame:
    """Filter each published party list, per department, to the parties that have votes there."""
    tables = Tables.of(spark, data)
    parsed_bundles = materialize(parse_bundles(tables.map_bundles))
    return trim_party_lists(
        parsed_bundles, _build_department_units(parsed_bundles, tables.areas)
    )


def party_strength_map(
    spark: SparkSession,
    data: Data,
    party: str = DEFAULT_PARTY,
    selections: Mapping[str, AreaFilter] = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Compute a party's share in every listed municipality and its province, for each named selection.

    Filters apply after the rollup, so a single municipality still shows its whole province's share.
    """
    tables = Tables.of(spark, data)
    share = party_share("detail", party)
    shares = rollup_results(_parse_bundle_entries(tables.map_bundles)).select(
        *AREA_KEY, share.alias("share")
    )

    parent_codes = {
        "province": extract_province_code("municipality"),
        "dept": extract_dept_code("municipality"),
    }
    matching_selections = array_compact(
        array(
            *(
                when(area_filter.test(), name)
                for name, area_filter in selections.items()
            )
        )
    )
    municipalities = (
        get_area_names(tables.areas, "municipality")
        .withColumns(parent_codes)
        .withColumn("selection", explode(matching_selections))
    )
    return (
        explode_by_level(
            cross_join_dimension(municipalities, tables.map_bundles, "contest")
        )
        .join(shares, AREA_KEY, "left")
        .groupBy("selection", "contest", "municipality")
        .pivot("area_level", list(ROLLUP_LEVELS))
        .agg(F.max("share"))
        .toDF(
            "selection",
            "contest",
            "municipality",
            *(f"{level}_share" for level in ROLLUP_LEVELS),
        )
        .fillna(0.0)
        .select(
            "selection",
            "contest",
            "municipality",
            "municipality_share",
            "province_share",
        )
    )


def _parse_bundle_entries(bundles: DataFrame) -> DataFrame:
    return entries_with_shares(parse_bundles(bundles))


def _build_department_units(parsed_bundles: DataFrame, areas: DataFrame) -> DataFrame:
    entries = entries_with_shares(parsed_bundles).drop("scope_leaders", "electorate")
    return select_department_units(entries, scopes_with_shares(parsed_bundles), areas)
