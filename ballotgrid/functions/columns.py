"""Helpers for naming and building columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def record(fields: Mapping[str, ColumnOrName]) -> Column:
    """Build a struct with the given field names, in the given order."""
    return struct(*(to_column(value).alias(name) for name, value in fields.items()))


def map_lookup(key: ColumnOrName, mapping: Mapping, default: object = None) -> Column:
    """Look up `key` in a small Python mapping, falling back to `default`."""
    result = lit(default)
    for map_key, value in mapping.items():
        result = when(to_column(key) == map_key, value).otherwise(result)
    return result


def collect_in_order(value: ColumnOrName, *order: ColumnOrName) -> Column:
    """Collect a group's values into an array, sorted ascending by `order`. Use only on groups of bounded size."""
    return sort_array(collect_list(struct(*order, to_column(value).alias("item"))))[
        "item"
    ]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so Catalyst does not inline an expensive expression into every filter on it."""
    return explode(array(value))
