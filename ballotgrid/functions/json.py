"""Strict JSON parsing and explicit JSON serialization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    to_json,
    transform_values,
)

from ballotgrid.functions.columns import ColumnOrName, record

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse one complete JSON value, returning null if it is truncated, has trailing text or has the wrong type.

    `from_json` alone accepts trailing text and returns partial results for malformed documents.
    The text is therefore wrapped in an object whose last field is only reached if parsing succeeds.
    """
    wrapped = concat(lit('{"body":['), text, lit('],"complete":true}'))
    parsed = from_json(
        wrapped, f"body array<{schema}>, complete boolean", _STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        array(parsed),
        lambda wrapper: wrapper["complete"] & (size(wrapper["body"]) == 1),
    )
    return get(valid, 0)["body"][0]


def parse_json_map(text: ColumnOrName, value_schema: str) -> Column:
    """Parse a `{key: value}` document into a map, in document order.

    Spark's parser returns null for the whole map if any value does not match the schema. In that
    case, fall back to parsing each value separately so that only the mismatched ones become null.
    """
    raw_entries = parse_json_strict(text, "map<string,string>")
    parsed_entries = transform_values(
        raw_entries, lambda _, value: parse_json_strict(value, value_schema)
    )
    return coalesce(
        parse_json_strict(text, f"map<string,{value_schema}>"), parsed_entries
    )


def json_member(key: ColumnOrName, value_json: ColumnOrName) -> Column:
    """Build a `"key":value` member from a value that is already serialized as JSON."""
    return concat(btrim(to_json(array(key)), lit("[]")), lit(":"), value_json)


def json_members(fields: Mapping[str, ColumnOrName]) -> Column:
    """Serialize the fields as JSON object members, without the enclosing braces."""
    return regexp_replace(to_json_with_nulls(record(fields)), r"^\{|\}\z", "")


def json_object(*members: ColumnOrName) -> Column:
    """Build a JSON object from serialized members or arrays of them. Unlike a map, it allows mixed value types."""
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def to_json_with_nulls(value: ColumnOrName) -> Column:
    """Serialize a value as JSON, keeping null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
