"""Site locations, area name lookups and area filters."""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    dense_rank,
    explode,
    length,
    lit,
    max_by,
    row_number,
    substr,
    when,
)

from ballotgrid.functions.keys import (
    extract_dept_code,
    municipality_code,
    province_code,
    site_key,
)
from ballotgrid.functions.numbers import is_finite
from ballotgrid.functions.text import spanish_sort_key
from ballotgrid.operators.reshape import distinct_before_aggregate

_CODE_COLUMNS = {
    "department": "dept",
    "province": "province",
    "municipality": "municipality",
}


def filter_valid_points(site_points: DataFrame) -> DataFrame:
    """Keep the points with finite coordinates and add the `site` key."""
    return site_points.where(is_finite("x") & is_finite("y")).withColumn(
        "site", site_key()
    )


def get_latest_points(site_points: DataFrame) -> DataFrame:
    """Return `x` and `y` from the latest valid point for each site."""
    latest_coords = [max_by(axis, "point_id").alias(axis) for axis in ("x", "y")]
    return filter_valid_points(site_points).groupBy("site").agg(*latest_coords)


def get_area_names(areas: DataFrame, level: str) -> DataFrame:
    """Return the code-to-name lookup for one area level, such as `province` and `province_name`."""
    code_col = _CODE_COLUMNS[level]
    return areas.where(col("area_level") == level).selectExpr(
        f"area_code AS {code_col}", f"area_name AS {code_col}_name"
    )


def with_area_names(df: DataFrame, areas: DataFrame, *levels: str) -> DataFrame:
    """Add an area name column for each of the given levels. Unknown codes get a null name."""
    for level in levels:
        df = df.join(get_area_names(areas, level), _CODE_COLUMNS[level], "left")
    return df


def filter_known_areas(df: DataFrame, areas: DataFrame, level: str) -> DataFrame:
    """Keep the rows whose area code at `level` exists in `areas`."""
    return df.join(get_area_names(areas, level), _CODE_COLUMNS[level], "left_semi")


def get_department_slugs(areas: DataFrame) -> DataFrame:
    """Return each `dept` with its `dept_slug`, which is used as its directory name."""
    return areas.where(col("area_level") == "department").selectExpr(
        "area_code AS dept", "slug AS dept_slug"
    )


class AreaFilter(NamedTuple):
    """A filter on area codes. Levels that are not set match every row.

    Apply it after a rollup, so that filtering to one municipality still shows totals for its whole province.
    """

    dept: str | None = None
    province: str | None = None
    municipality: str | None = None

    def test(self) -> Column:
        """Return a predicate that compares each level that is set with the column of the same name."""
        conditions = [
            col(level) == code
            for level, code in self._asdict().items()
            if code is not None
        ]
        return reduce(and_, conditions, lit(True))


def territories_by_department(territories: DataFrame, areas: DataFrame) -> DataFrame:
    """Assign each territory to the departments given by its municipality code and its `department` property."""
    dept_from_code = extract_dept_code("municipality")
    dept_from_property = extract_dept_code("department")
    matched_by = (
        when(dept_from_code == dept_from_property, "both")
        .when(dept_from_code == col("dept"), "code")
        .otherwise("property")
    )
    exploded = territories.withColumn(
        "dept", explode(array_distinct(array(dept_from_code, dept_from_property)))
    )
    return filter_known_areas(exploded, areas, "department").withColumn(
        "matched_by", matched_by
    )


def build_selector_lists(turnout: DataFrame, areas: DataFrame) -> DataFrame:
    """List the municipalities that voted in each round and department, with display labels and sort ranks."""
    municipalities = (
        distinct_before_aggregate(
            turnout, "round_no", "dept", "province_no", "section_no"
        )
        .groupBy("round_no", "dept", municipality_code().alias("municipality"))
        .agg(F.min(province_code()).alias("province"))
    )
    dept_window = Window.partitionBy("round_no", "dept")
    province_window = Window.partitionBy("round_no", "dept", "province")
    name_order = [
        spanish_sort_key("municipality_name").asc_nulls_first(),
        "municipality",
    ]
    default_province_label = concat(
        lit("Provincia "), substr("province", length("dept") + 1)
    )
    return with_area_names(municipalities, areas, "province", "municipality").select(
        "round_no",
        "dept",
        "municipality",
        "province",
        coalesce("province_name", default_province_label).alias("province_label"),
        coalesce("municipality_name", "municipality").alias("municipality_label"),
        dense_rank().over(dept_window.orderBy("province")).alias("province_rank"),
        row_number().over(dept_window.orderBy(*name_order)).alias("name_rank"),
        row_number()
        .over(province_window.orderBy(*name_order))
        .alias("rank_in_province"),
    )
