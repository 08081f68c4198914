"""Aggregate station turnout to sites and municipalities.

Stations of one site may have conflicting site names or municipalities. Conflicts resolve to the *first*
value: the first non-null one when rows are sorted in *admin order*, the order of the source files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    col,
    count,
    expr,
    struct,
    when,
)

from ballotgrid.functions.keys import municipality_code, province_code, site_key
from ballotgrid.functions.numbers import totals
from ballotgrid.model import ADMIN_COLUMNS, RACE_KEY, SITE_KEY, TURNOUT_COUNTS
from ballotgrid.operators.reshape import distinct_before_aggregate


def _admin_columns_through(name: str) -> list[str]:
    return ADMIN_COLUMNS[: ADMIN_COLUMNS.index(name) + 1]


def admin_sort_order() -> list[Column]:
    """Return sort expressions for the ten admin columns, ascending with nulls last."""
    return [asc_nulls_last(name) for name in ADMIN_COLUMNS]


def admin_sort_key(through: str = ADMIN_COLUMNS[-1]) -> Column:
    """Return the admin columns up to and including `through` as a struct that sorts in admin order."""
    fields = ", ".join(
        f"{name} IS NULL, {name}" for name in _admin_columns_through(through)
    )
    return expr(f"struct({fields})")


def _first_non_null_key(name: str) -> Column:
    """Return an aggregate for the `admin_sort_key` of the first row where column `name` is not null."""
    return F.min(when(col(name).isNotNull(), admin_sort_key(name)))


def _first(name: str) -> Column:
    return _first_non_null_key(name)[name].alias(name)


def _first_location_columns() -> list[Column]:
    location = _first_non_null_key("section_no")
    return [
        site_key().alias("site"),
        province_code("dept", location["province_no"]).alias("province"),
        municipality_code(
            "dept", location["province_no"], location["section_no"]
        ).alias("municipality"),
    ]


def sum_site_turnout(turnout: DataFrame) -> DataFrame:
    """Sum turnout counts per race and site, keeping the first province, municipality and names.

    Stations with identical site attributes are pre-aggregated with a hash aggregate, so only the
    few remaining variants of each site have to be compared.
    """
    sum_exprs = totals("reported_valid", *TURNOUT_COUNTS)
    variants = turnout.groupBy(*RACE_KEY, *_admin_columns_through("site_name")).agg(
        *sum_exprs
    )
    return variants.groupBy(*SITE_KEY).agg(
        *_first_location_columns(),
        _first("municipality_name"),
        _first("site_name"),
        *sum_exprs,
    )


def get_site_locations(turnout: DataFrame) -> DataFrame:
    """Return the first `province` and `municipality` per race and site. Reads fewer columns than `sum_site_turnout`."""
    variants = distinct_before_aggregate(
        turnout, *SITE_KEY, *_admin_columns_through("section_no")
    )
    return variants.groupBy(*SITE_KEY).agg(*_first_location_columns())


def get_municipality_names(turnout: DataFrame) -> DataFrame:
    """Return the first name of every municipality that appears in any row, per race."""
    variants = distinct_before_aggregate(
        turnout, *RACE_KEY, *_admin_columns_through("municipality_name")
    )
    return variants.groupBy(municipality_code().alias("municipality"), *RACE_KEY).agg(
        _first("municipality_name")
    )


def get_municipality_names_via_sites(turnout: DataFrame) -> DataFrame:
    """Return every municipality with an assigned site, per race, with the first name among its sites' rows."""
    variants = distinct_before_aggregate(
        turnout, *SITE_KEY, *_admin_columns_through("municipality_name")
    )
    sites = variants.groupBy(*SITE_KEY).agg(
        *_first_location_columns(),
        _first_non_null_key("municipality_name").alias("naming"),
    )
    return sites.groupBy("municipality", *RACE_KEY).agg(
        F.min("naming")["municipality_name"].alias("municipality_name")
    )


def merge_municipality_names(names: DataFrame, contests: DataFrame) -> DataFrame:
    """Return one row per municipality in the listed contests, using the earliest contest's non-null name."""
    name_candidate = struct("contest_ord", "contest", "municipality_name")
    earliest = F.min(when(col("municipality_name").isNotNull(), name_candidate))
    return (
        names.join(contests, "contest")
        .groupBy("dept", "municipality")
        .agg(
            earliest["municipality_name"].alias("municipality_name"),
            earliest["contest"].alias("name_contest"),
            count("*").cast("int").alias("contest_count"),
            bool_and(col("scope_level") != "municipality").alias("names_only"),
        )
    )
