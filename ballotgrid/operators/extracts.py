"""Per-department extracts of the published vote shares, for single-department maps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
)

from ballotgrid.functions.keys import extract_dept_code
from ballotgrid.operators.geography import filter_known_areas


def select_department_units(
    entries_df: DataFrame, scopes_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Union the sites and scopes whose `dept` is in `areas_df`, tagging each row with its `unit_level`.

    A site's department is derived from its municipality code. A scope must be the department
    itself or one of its municipalities in `areas_df`.
    """
    codes_df = areas_df.where(
        "area_level IN ('department', 'municipality')"
    ).selectExpr("area_code AS scope")
    known_scopes_df = (
        scopes_df.join(codes_df, "scope", "left_semi")
        .withColumn("dept", extract_dept_code("scope"))
        .drop("scope")
    )
    sites_df = entries_df.withColumnRenamed("site", "unit_code").withColumn(
        "unit_level", lit("site")
    )
    units_df = sites_df.unionByName(
        known_scopes_df.withColumn("unit_level", lit("scope")), allowMissingColumns=True
    )
    return filter_known_areas(units_df, areas_df, "department")


def trim_party_lists(party_lists_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Return the listed `parties` with a positive share in any unit, ranked in list order per bundle and department."""
    active_df = (
        units_df.select("bundle_id", "contest", "dept", "unit_level", inline("shares"))
        .where("share > 0")
        .groupBy("bundle_id", "dept", "party", "contest")
        .agg(
            expr("bool_or(unit_level = 'site') AS at_site"),
            expr("bool_or(unit_level = 'scope') AS in_scope"),
        )
    )
    positions_df = party_lists_df.select(
        "bundle_id", posexplode(array_distinct("parties")).alias("position", "party")
    )
    rank = row_number().over(
        Window.partitionBy("bundle_id", "dept").orderBy("position")
    )
    ranked_df = active_df.join(positions_df, ["bundle_id", "party"]).withColumn(
        "party_rank", rank
    )
    return ranked_df.select(
        "bundle_id", "dept", "party", "contest", "party_rank", "at_site", "in_scope"
    )
