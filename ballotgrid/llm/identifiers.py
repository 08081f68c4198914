"""Detection of direct identifiers (PII) in text: email addresses, IP addresses, payment cards and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    forall,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    substring,
    transform,
    when,
)

from ballotgrid.llm.expressions import index_range, let
from ballotgrid.llm.spans import find_spans


class _IdentifierType(NamedTuple):
    """Detection rule for matches of `pattern` that pass `valid`. The `cue` prefilter skips texts that cannot match."""

    name: str
    pattern: str
    cue: Callable[[Column], Column]
    valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digit(text: Column) -> Column:
    return text.rlike("^[^0-9]*+[0-9]")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, index: Column) -> Column:
            weighted = substring(reversed_digits, index + 1, lit(1)).cast("int") * (
                1 + index % 2
            )
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        length = F.length(reversed_digits)
        return length.between(13, 19) & (
            aggregate(index_range(length), lit(0), add_digit) % 10 == 0
        )

    return let(reverse(_digits(value)), passes_luhn)


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear
# and prevent stack overflows on very long runs of letters or digits.
_IDENTIFIER_TYPES = (
    _IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
        lambda value: lit(True),
    ),
    _IdentifierType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_digit,
        _is_ipv4_address,
    ),
    _IdentifierType("card", r"[0-9](?:[\x20-]?+[0-9])++", _has_digit, _is_card_number),
    _IdentifierType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: F.length(_digits(value)).between(9, 15),
    ),
)
IDENTIFIER_TYPE_NAMES = tuple(id_type.name for id_type in _IDENTIFIER_TYPES)


def find_identifiers(text: Column) -> Column:
    """Return identifier spans with `value` and `kind` fields.

    Spans are ordered by type, as in `IDENTIFIER_TYPE_NAMES`, then by position. Different types may overlap.
    """

    def find_spans_of_type(id_type: _IdentifierType) -> Column:
        valid_spans = F.filter(
            find_spans(text, id_type.pattern), lambda span: id_type.valid(span["value"])
        )
        labelled_spans = transform(
            valid_spans, lambda span: span.withField("kind", lit(id_type.name))
        )
        return when(id_type.cue(text), labelled_spans).otherwise(array())

    return concat(*map(find_spans_of_type, _IDENTIFIER_TYPES))


def entity_key(span: Column) -> Column:
    """Return a normalized key for a span, ignoring case and the separators in card and phone numbers."""
    is_number = span["kind"].isin("card", "phone")
    normalized_value = when(is_number, _digits(span["value"])).otherwise(
        lower(span["value"])
    )
    return concat_ws(":", span["kind"], normalized_value)
