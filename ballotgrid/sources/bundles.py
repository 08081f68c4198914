"""Parse map *bundles*, each pairing a page of published site records with the matching page of party shares.

An *entry* is one record in the sites document. Both documents are in the same table row, so entries are
matched to their shares without a shuffle. A document that is not a complete JSON object is treated as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    get,
    inline,
    lit,
    map_entries,
    map_values,
    map_zip_with,
    size,
    sort_array,
    transform,
    transform_values,
    when,
)

from ballotgrid.functions.columns import evaluate_once, record
from ballotgrid.functions.json import parse_json_strict, parse_json_map
from ballotgrid.functions.keys import (
    extract_dept_code,
    normalize_code,
    extract_province_code,
)
from ballotgrid.functions.numbers import (
    cast_votes_or_sum,
    clean_count,
    parse_decimal,
    coalesce_zero,
)
from ballotgrid.model import COUNT_FIELDS

BUNDLE_KEY = ["bundle_id", "contest"]

# Read counts as strings because some are quoted, fractional or malformed.
_COUNT_FIELDS_DDL = ", ".join(f"{field} string" for field in COUNT_FIELDS)
_ENTRY_SCHEMA = f"struct<municipio string, recinto string, {_COUNT_FIELDS_DDL}, ganador double, x double, y double>"
_SHARE_MAPS_SCHEMA = "map<string, map<string, double>>"
_SHARES_SCHEMA = f"struct<partidos array<string>, scopes {_SHARE_MAPS_SCHEMA}, recintos {_SHARE_MAPS_SCHEMA}>"
_SHARE_LIST_SCHEMA = "array<struct<party string, share double>>"


def parse_bundles(bundles: DataFrame) -> DataFrame:
    """Parse each bundle into `entries` and `site_shares` keyed by site, `scope_shares` keyed by code, and `parties`."""

    def parse_share_maps(field: str) -> Column:
        # One malformed share nulls the whole typed map. Fall back to parsing strings so only that value is lost.
        raw_json = parse_json_strict("shares_json", f"struct<{field} string>")[field]
        fallback = parse_json_map(raw_json, "map<string, string>").try_cast(
            _SHARE_MAPS_SCHEMA
        )
        return coalesce(col("document")[field], fallback, create_map())

    return bundles.withColumn(
        "document", evaluate_once(parse_json_strict("shares_json", _SHARES_SCHEMA))
    ).select(
        *BUNDLE_KEY,
        _parse_entries().alias("entries"),
        parse_share_maps("recintos").alias("site_shares"),
        parse_share_maps("scopes").alias("scope_shares"),
        col("document.partidos").alias("parties"),
    )


def unreadable_documents(bundles: DataFrame) -> DataFrame:
    """Return one row per missing or malformed `document` (`sites_json` or `shares_json`), with a `reason`."""
    documents = bundles.unpivot(
        BUNDLE_KEY, ["sites_json", "shares_json"], "document", "text"
    )
    invalid_df = documents.where(parse_json_strict("text", "struct<>").isNull())
    return invalid_df.selectExpr(
        *BUNDLE_KEY, "document", "if(text IS NULL, 'missing', 'not_object') AS reason"
    )


def read_entries(bundles: DataFrame) -> DataFrame:
    """Return one row per entry with area codes, cleaned counts and coordinates. Share documents are not read."""
    return _flatten_entries(
        bundles.select(*BUNDLE_KEY, explode(_parse_entries()).alias("site", "entry"))
    )


def entries_with_shares(parsed_bundles: DataFrame) -> DataFrame:
    """Return one row per entry with its `shares` array and its bundle's `scope_leaders`."""
    wrapped_entries = transform_values(
        "entries", lambda _, entry: record({"entry": entry})
    )
    joined_entries = map_zip_with(
        wrapped_entries,
        "site_shares",
        lambda site, wrapper, shares: when(
            wrapper.isNotNull(),
            record(
                {
                    "site": site,
                    "entry": wrapper["entry"],
                    "shares": to_share_list(shares),
                }
            ),
        ),
    )
    sites = parsed_bundles.select(
        *BUNDLE_KEY, _scope_leaders().alias("scope_leaders"), "entries", "site_shares"
    )
    return _flatten_entries(
        sites.select(
            *BUNDLE_KEY,
            "scope_leaders",
            inline(array_compact(map_values(joined_entries))),
        )
    )


def scopes_with_shares(parsed_bundles: DataFrame) -> DataFrame:
    """Return one row per scope with its raw key as `unit_code`, its normalized `scope` code and its `shares`."""
    scopes = parsed_bundles.select(
        *BUNDLE_KEY, explode("scope_shares").alias("unit_code", "shares")
    )
    return scopes.withColumns(
        {"scope": normalize_code("unit_code"), "shares": to_share_list(col("shares"))}
    )


def to_share_list(shares: Column) -> Column:
    """Convert a published `{party: share}` map to an array of structs in document order."""
    return map_entries(shares).cast(_SHARE_LIST_SCHEMA)


def scope_leader(code_col: str) -> Column:
    """Return the leading party in the entry's department or municipality, based on its own bundle's scope shares."""
    return scope_leader_with_tie_flag(code_col)["party"]


def scope_leader_with_tie_flag(code_col: str) -> Column:
    """Return a struct with the scope's leading `party` and an `is_tied` flag. Ties go to the name that sorts first."""
    return get(
        "scope_leaders",
        array_position("scope_leaders.scope", col(code_col)).cast("int") - 1,
    )


def _parse_entries() -> Column:
    return parse_json_map("sites_json", _ENTRY_SCHEMA)


def _scope_leaders() -> Column:
    """Return the leader of each scope with a positive share. For duplicate codes, the higher share comes first."""
    positive_sql = "filter(map_entries(scope.value), share -> share.value > 0)"
    ranked_sql = f"sort_array(transform({positive_sql}, share -> struct(-share.value AS deficit, share.key AS party)))"
    scopes = expr(
        f"transform(map_entries(scope_shares), scope -> struct({ranked_sql} AS ranked, scope.key AS code))"
    )

    def get_leader(scope: Column) -> Column:
        leader, runner_up = (get(scope["ranked"], index) for index in (0, 1))
        is_tied = leader["deficit"].eqNullSafe(runner_up["deficit"])
        return record(
            {
                "scope": normalize_code(scope["code"]),
                "party": leader["party"],
                "is_tied": is_tied,
            }
        )

    return transform(
        sort_array(F.filter(scopes, lambda scope: size(scope["ranked"]) > 0)),
        get_leader,
    )


def _flatten_entries(entries: DataFrame) -> DataFrame:
    """Flatten the `entry` struct into columns. `electorate` is the unrounded voter count, or null if invalid."""
    municipality = normalize_code("entry.municipio")
    electorate = parse_decimal(coalesce("entry.habilitados", lit("0")))
    entry_cols = {
        "site_name": col("entry.recinto"),
        "municipality": municipality,
        "province": extract_province_code(municipality),
        "dept": extract_dept_code(municipality),
        **{name: clean_count(f"entry.{field}") for field, name in COUNT_FIELDS.items()},
        "electorate": when(electorate >= 0, electorate),
        "scope_winner_share": col("entry.ganador"),
        "x": col("entry.x"),
        "y": col("entry.y"),
    }
    imputed_cols = {
        "valid_votes": coalesce_zero("valid_votes"),
        "cast_votes": cast_votes_or_sum(
            "cast_votes", "valid_votes", "blank_votes", "null_votes"
        ),
    }
    return entries.withColumns(entry_cols).withColumns(imputed_cols).drop("entry")
