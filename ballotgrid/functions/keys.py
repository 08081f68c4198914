"""Site keys and area codes. These look numeric but are strings: 7.1 and 7.10 are different sites."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    inline,
    length,
    lit,
    lpad,
    ltrim,
    nullif,
    struct,
    substring,
    when,
)

from ballotgrid.functions.columns import ColumnOrName, to_column


def site_key(
    locality: ColumnOrName = "locality", site_no: ColumnOrName = "site_no"
) -> Column:
    """Build the composite key `<locality>.<site_no>`, or null if either part is null.

    Site numbers are only unique within a locality.
    """
    return concat(
        to_column(locality).cast("string"), lit("."), to_column(site_no).cast("string")
    )


def _pad_two_digits(number: ColumnOrName) -> Column:
    digits = to_column(number).cast("string")
    return when(length(digits) < 2, lpad(digits, 2, "0")).otherwise(digits)


def province_code(
    dept: ColumnOrName = "dept", province_no: ColumnOrName = "province_no"
) -> Column:
    """Build a province code, e.g. `801` for department 8, province 1."""
    return concat(dept, _pad_two_digits(province_no))


def municipality_code(
    dept: ColumnOrName = "dept",
    province_no: ColumnOrName = "province_no",
    section_no: ColumnOrName = "section_no",
) -> Column:
    """Build a municipality code, e.g. `80102` for department 8, province 1, section 2."""
    return concat(province_code(dept, province_no), _pad_two_digits(section_no))


def normalize_code(code: ColumnOrName) -> Column:
    """Strip leading zeros from a raw area code, returning null if the result is empty."""
    return nullif(ltrim(code, lit("0")), lit(""))


def extract_dept_code(code: ColumnOrName) -> Column:
    """Extract the department code from a normalized area code."""
    return substring(code, 1, 1)


def extract_province_code(code: ColumnOrName) -> Column:
    """Extract the province code, including its department prefix, from a normalized municipality code."""
    return substring(code, 1, 3)


def explode_area_levels(**codes: ColumnOrName) -> Column:
    """Generate one (`area_level`, `area_code`) row per keyword argument."""
    levels = [
        struct(lit(level).alias("area_level"), to_column(code).alias("area_code"))
        for level, code in codes.items()
    ]
    return inline(array(*levels))
