"""Column expressions for strings and arrays. All run in linear or near-linear time."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    concat,
    element_at,
    greatest,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from ballotgrid.functions.columns import ColumnOrName, to_column

_SCAN_BLOCK_SIZE = 256
_NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def _build_word_pattern(separators: str) -> str:
    """Build a regex that matches a run of any characters except the given ASCII separators.

    Java uses a lookup table for individually listed characters, which is many times faster than testing ranges.
    """
    return "[^" + "".join(f"\\x{ord(separator):02X}" for separator in separators) + "]+"


# Words delimited by whitespace, and words delimited by any non-alphanumeric ASCII character.
NON_WHITESPACE_WORD_PATTERN = _build_word_pattern(string.whitespace)
ALPHANUMERIC_WORD_PATTERN = _build_word_pattern(_NOT_ALPHANUMERIC)


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(to_column(text).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a higher-order function."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def find_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def index_range(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def fingerprint(*cols: ColumnOrName) -> Column:
    """Return a 16-byte hash of the columns for use as a join or grouping key. Never null."""
    return unhex(
        concat(*(lpad(F.hex(xxhash64(lit(seed), *cols)), 16, "0") for seed in (1, 2)))
    )


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative result of `merge` after each element of an integer array.

    Appending to an array copies it, so results are appended one block at a time.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        partials = aggregate(
            block,
            F.array(initial),
            lambda acc, x: array_append(acc, merge(last(acc), x)),
        )
        return F.slice(partials, 2, _SCAN_BLOCK_SIZE)

    def scan_blocks(array: Column) -> Column:
        return aggregate(
            sequence(lit(1), greatest(size(array), lit(1)), lit(_SCAN_BLOCK_SIZE)),
            F.array(nullif(lit(0), lit(1))),
            lambda acc, start: concat(
                acc, scan_block(F.slice(array, start, _SCAN_BLOCK_SIZE), last(acc))
            ),
        )

    return let(values, scan_blocks)


def last(values: Column) -> Column:
    return element_at(values, -1)
