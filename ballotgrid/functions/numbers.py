"""Counts, rates and rounding. Counts stay integers; rounding happens only in the final projection."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    floor,
    lit,
    pmod,
    signum,
    substring_index,
    try_divide,
    when,
)

from ballotgrid.functions.columns import ColumnOrName, to_column

# Shares are published with four decimals, so they are whole numbers of basis points.
BASIS_POINTS = 10_000
COORDINATE_DECIMALS = 5


def coalesce_zero(count: ColumnOrName) -> Column:
    return coalesce(count, lit(0))


def total(count: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(count))


def totals(*column_names: str) -> list[Column]:
    """Return a `total` aggregate for each column, aliased to the column's name."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in column_names]


def deterministic_sum(fraction: Column) -> Column:
    """Sum small doubles into a decimal that does not depend on row order.

    Each value is split into two integers of seven decimal places each, which are summed exactly.
    """
    high_digits = floor(fraction * 1e7)
    low_digits = _round_half_away_from_zero((fraction * 1e7 - high_digits) * 1e7)
    return F.sum(high_digits) * expr("1e-7BD") + F.sum(low_digits) * expr("1e-14BD")


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, on_zero: float | None = 0.0
) -> Column:
    """Return `numerator / denominator`, or `on_zero` if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(on_zero))


def _round_half_away_from_zero(number: Column) -> Column:
    """Round to the nearest integer, ties away from zero, avoiding the string conversion in Spark's `round`."""
    return (number + signum(number) / 2).cast("bigint")


def round_share(
    numerator: ColumnOrName, denominator: ColumnOrName, on_zero: float | None = 0.0
) -> Column:
    """Divide two counts like `safe_divide` and round to four decimals, ties away from zero.

    Scaling before dividing keeps a tie such as 3 / 160 exact. Rounding the floating-point quotient
    afterwards would miss it.
    """
    basis_points = try_divide(to_column(numerator) * float(BASIS_POINTS), denominator)
    return coalesce(
        _round_half_away_from_zero(basis_points) / BASIS_POINTS, lit(on_zero)
    )


def round_coord(degrees: ColumnOrName) -> Column:
    """Round a coordinate to five decimals (about one meter)."""
    return F.round(degrees, COORDINATE_DECIMALS)


def invalid_rate(valid_votes: ColumnOrName, cast_votes: ColumnOrName) -> Column:
    """Return the fraction of cast votes that are invalid, or 1 if no votes were cast."""
    return safe_divide(
        to_column(cast_votes) - to_column(valid_votes), cast_votes, on_zero=1.0
    )


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), and null for null."""
    return F.abs(value) < float("inf")


def whole_number(cell: ColumnOrName) -> Column:
    """Parse a cell such as `12`, `-3` or `12.0` as an integer, returning null for anything else."""
    digits = substring_index(cell, ".", 1)
    return when(
        to_column(cell).rlike(r"^-?[0-9]{1,18}(?:\.0)?\z"), digits.cast("bigint")
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a numeric string as an exact decimal, returning null if it is invalid."""
    return to_column(text).try_cast("decimal(36,18)")


def clean_count(text: ColumnOrName) -> Column:
    """Parse a published count and round it half up, returning null if it is negative or non-numeric."""
    number = parse_decimal(text)
    return when(number >= 0, F.round(number).cast("bigint"))


def cast_votes_or_sum(cast_votes: ColumnOrName, *components: ColumnOrName) -> Column:
    """Return `cast_votes`, falling back to the sum of its components when it is null."""
    return coalesce(
        cast_votes, sum(coalesce_zero(component) for component in components)
    )


def vote_weight(valid_votes: ColumnOrName, share: ColumnOrName) -> Column:
    """Multiply valid votes by a published share in integer basis points, so sums do not depend on row order."""
    return to_column(valid_votes) * _round_half_away_from_zero(
        to_column(share) * BASIS_POINTS
    )


def votes_from_weight(weight: ColumnOrName) -> Column:
    """Convert a positive `vote_weight` to whole votes, rounding half up. The results may not sum to the total."""
    return call_function(
        "div", to_column(weight) + BASIS_POINTS // 2, lit(BASIS_POINTS)
    )


def scale_half_even(
    count: ColumnOrName, numerator: ColumnOrName, denominator: ColumnOrName
) -> Column:
    """Compute `count * numerator / denominator` in exact integer arithmetic, rounding half to even."""
    product = to_column(count).cast("decimal(19,0)") * to_column(numerator).cast(
        "decimal(18,0)"
    )
    dividend = when(to_column(denominator) < 0, -product).otherwise(product)
    divisor = F.abs(denominator)
    remainder = pmod(dividend, divisor)
    quotient = call_function("div", dividend - remainder, divisor)
    return quotient + (2 * remainder + pmod(quotient, lit(2)) > divisor).cast("bigint")
