"""Access rows of text cells whose headers vary.

Party columns differ between files and between blocks of a sheet, so headers are treated as data: each
is parsed once into a `layout` column, which rows then use to look up their cells by position.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    expr,
    from_json,
    get,
    lit,
    size,
    transform,
)

from ballotgrid.functions.columns import ColumnOrName, record
from ballotgrid.functions.numbers import whole_number
from ballotgrid.model import STATION_HEADERS


class HeaderLayout:
    """Splits a header into `known` columns, matched by name, and *options* (all remaining columns)."""

    def __init__(self, known_columns: Iterable[str]):
        self.known = list(known_columns)

    def of(self, header: ColumnOrName) -> Column:
        """Build a struct of the header's `width`, known column `positions` (-1 if absent) and `options`."""
        known_names = from_json(lit(json.dumps(self.known)), "array<string>")
        columns = transform(
            header, lambda name, position: record({"name": name, "position": position})
        )
        return record(
            {
                "width": size(header),
                "positions": transform(
                    known_names,
                    lambda name: array_position(header, name).cast("int") - 1,
                ),
                "options": F.filter(
                    columns, lambda column: ~array_contains(known_names, column["name"])
                ),
            }
        )

    def text(self, name: str) -> Column:
        """Return the text of a known column, or null if the cell is empty or the header lacks the column."""
        return expr(
            f"nullif(get(cells, layout.positions[{self.known.index(name)}]), '')"
        )

    def number(self, name: str) -> Column:
        """Return the integer value of a known column, or null."""
        return expr(f"get(numbers, layout.positions[{self.known.index(name)}])")

    def station_columns(self) -> list[Column]:
        """Return the known administrative and count columns, typed and aliased to their canonical names."""
        return [
            (
                self.text(header) if name.endswith("_name") else self.number(header)
            ).alias(name)
            for header, name in STATION_HEADERS.items()
            if header in self.known
        ]


def with_numbers(rows: DataFrame) -> DataFrame:
    """Add a `numbers` array with each element of `cells` parsed as an integer, or null."""
    return rows.withColumn("numbers", transform("cells", whole_number))


def option_count(option: Column) -> Column:
    """Return the row's integer value for one of its layout's options."""
    return get("numbers", option["position"])
