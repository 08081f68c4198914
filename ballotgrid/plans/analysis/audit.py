"""Data quality checks on the stored count: tally sheets, site keys, party names and geocoding coverage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    split,
    struct,
    try_divide,
    when,
)

from ballotgrid.functions.columns import ColumnOrName
from ballotgrid.functions.keys import municipality_code, site_key
from ballotgrid.functions.numbers import total, totals
from ballotgrid.functions.text import normalize_name, slug
from ballotgrid.model import RACE_KEY, STATION_KEY
from ballotgrid.operators.ballots import index_ballot_parties
from ballotgrid.operators.geography import get_latest_points, filter_valid_points
from ballotgrid.operators.order_statistics import exact_median, find_large_groups
from ballotgrid.operators.reshape import distinct_before_aggregate
from ballotgrid.operators.salting import SaltedTable
from ballotgrid.operators.validation import (
    violates_any,
    find_rule_violations,
    collapse_copies,
)
from ballotgrid.sinks.datasets import repartition_for_write, write_table
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import (
    frees_scratch,
    materialize_lookup,
    materialize,
    resolve_output_folder,
    run_concurrently,
)

FOLDER = "audit"

# Scales the median absolute deviation (MAD) so that scores are comparable to standard z-scores.
_MAD_TO_Z = 0.6745


def station_audit(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write and return one row per station and violated rule, partitioned by race."""
    tables = Tables.of(spark, data)
    output_path = resolve_output_folder(spark, out_dir)
    invalid_stations = find_rule_violations(
        tables.turnout, tables.tallies, index_ballot_parties(tables.tallies)
    )
    findings = invalid_stations.select(
        *RACE_KEY, "station", explode(split("rules", ",")).alias("rule")
    )
    return write_table(
        repartition_for_write(findings, RACE_KEY),
        f"{output_path}/{FOLDER}/findings",
        RACE_KEY,
    )


@frees_scratch
def validated_totals(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Recompute every race's totals from the stations that pass validation, alongside the raw totals.

    Identical rows are deduplicated, with their count in `copies`. Turnout and tallies are written to
    `accepted`, or to `quarantine` with the violated rules as `reason`. Most stations pass the first validation.
    The rest are revalidated, after deduplicating only those with a repeated turnout row or party.
    """
    tables = Tables.of(spark, data)
    output_path = f"{resolve_output_folder(spark, out_dir)}/{FOLDER}"
    ballots = index_ballot_parties(tables.tallies)

    def find_invalid_stations(turnout: DataFrame, tallies: DataFrame) -> SaltedTable:
        violations = find_rule_violations(
            turnout, tallies, ballots, check_real_counts=False
        )
        return SaltedTable(violations.withColumnRenamed("rules", "reason"), STATION_KEY)

    flagged_stations = find_invalid_stations(tables.turnout, tables.tallies)
    stations_with_duplicates = flagged_stations.where(
        violates_any("reason", "repeated_turnout", "repeated_party")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        possible_duplicates, unique_rows = stations_with_duplicates.screen(df)
        return materialize(collapse_copies(possible_duplicates)).unionByName(
            unique_rows.withColumn("copies", lit(1))
        )

    # False positives from `screen` are harmless: a valid station passes revalidation too.
    flagged_turnout, passed_turnout = flagged_stations.screen(tables.turnout)
    flagged_tallies, passed_tallies = flagged_stations.screen(tables.tallies)
    flagged_dfs = run_concurrently(
        spark,
        lambda: materialize(flagged_turnout),
        lambda: materialize(flagged_tallies),
    )
    deduped_turnout, deduped_tallies = map(deduplicate, flagged_dfs)
    rejected = find_invalid_stations(deduped_turnout, deduped_tallies)
    turnout, tallies = run_concurrently(
        spark,
        lambda: materialize(rejected.join_to(deduped_turnout, "left")),
        lambda: materialize(rejected.join_to(deduped_tallies, "left")),
    )

    def union_valid_rows(passed: DataFrame, revalidated: DataFrame) -> DataFrame:
        return (
            revalidated.where("reason IS NULL")
            .drop("reason")
            .unionByName(passed.withColumn("copies", lit(1)))
        )

    accepted, quarantined, *_ = run_concurrently(
        spark,
        lambda: write_table(
            union_valid_rows(passed_tallies, tallies), f"{output_path}/accepted/tallies"
        ),
        lambda: write_table(
            tallies.where("reason IS NOT NULL"), f"{output_path}/quarantine/tallies"
        ),
        lambda: write_table(
            union_valid_rows(passed_turnout, turnout), f"{output_path}/accepted/turnout"
        ),
        lambda: write_table(
            turnout.where("reason IS NOT NULL"), f"{output_path}/quarantine/turnout"
        ),
    )

    def aggregate_by_party(votes: DataFrame, *agg_exprs: str) -> DataFrame:
        return votes.groupBy(*RACE_KEY, "party").agg(
            *map(expr, ["sum(votes * copies) AS raw_votes", *agg_exprs])
        )

    # Only stations with a repeated party need a distinct count; otherwise each row is one station.
    quarantined = quarantined.withColumn(
        "repeater", when(violates_any("reason", "repeated_party"), col("station"))
    )
    rejected_stations_sql = (
        "count_if(repeater IS NULL) + count(DISTINCT repeater) AS rejected_stations"
    )
    return (
        aggregate_by_party(
            accepted, "sum(votes) AS accepted_votes", "count(*) AS accepted_stations"
        )
        .unionByName(
            aggregate_by_party(quarantined, rejected_stations_sql),
            allowMissingColumns=True,
        )
        .groupBy(*RACE_KEY, "party")
        .agg(
            *totals(
                "raw_votes", "accepted_votes", "accepted_stations", "rejected_stations"
            )
        )
    )


def station_outliers(
    spark: SparkSession, data: Data, threshold: float = 3.5, min_stations: int = 10
) -> DataFrame:
    """Find stations whose turnout rate is an outlier within their municipality.

    The score is the modified z-score of Iglewicz and Hoaglin, which uses medians so that the
    outliers themselves do not distort the baseline.
    """
    group_cols = ["municipality", *RACE_KEY]
    stations = materialize(
        Tables.of(spark, data)
        .turnout.groupBy(
            *RACE_KEY, municipality_code().alias("municipality"), "station"
        )
        .agg(*totals("cast_votes", "registered"))
        .where("registered > 0")
        .selectExpr(*group_cols, "station", "cast_votes / registered AS turnout_rate")
    )
    large_groups = find_large_groups(stations, group_cols)
    medians = exact_median(stations, group_cols, "turnout_rate", large_groups).where(
        col("row_count") >= min_stations
    )
    stations_with_median = stations.join(
        materialize_lookup(medians.selectExpr(*group_cols, "median AS median_rate")),
        group_cols,
    )
    deviation = col("turnout_rate") - col("median_rate")
    mad_df = exact_median(
        stations_with_median.withColumn("distance", F.abs(deviation)),
        group_cols,
        "distance",
        large_groups,
    )
    return (
        stations_with_median.join(
            materialize_lookup(mad_df.selectExpr(*group_cols, "median AS spread")),
            group_cols,
        )
        .withColumn("score", try_divide(_MAD_TO_Z * deviation, "spread"))
        .where(F.abs("score") > threshold)
        .select(
            *RACE_KEY,
            "municipality",
            "station",
            "turnout_rate",
            "median_rate",
            "spread",
            "score",
        )
    )


def geocode_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Count each race's sites, votes and voters by `status`: mapped, or the reason for exclusion from the map."""
    tables = Tables.of(spark, data)
    site_cols = ["locality", "site_no", *RACE_KEY]
    turnout = tables.turnout.groupBy(*site_cols).agg(
        *totals("registered"), count("site_name").alias("names")
    )
    tallies = tables.tallies.groupBy(*site_cols).agg(
        total("votes").alias("valid_votes")
    )
    status = (
        when(col("registered").isNull(), "no_turnout")
        .when(col("valid_votes").isNull(), "no_tallies")
        .when(col("valid_votes") <= 0, "no_votes")
        .when(col("names") == 0, "no_name")
        .when(col("x").isNull(), "no_point")
        .otherwise("mapped")
    )
    return (
        turnout.join(tallies, site_cols, "full")
        .withColumn("site", site_key())
        .join(get_latest_points(tables.site_points), "site", "left")
        .groupBy(*RACE_KEY, status.alias("status"))
        .agg(count("*").alias("sites"), *totals("valid_votes", "registered"))
    )


def geography_conflicts(spark: SparkSession, data: Data) -> DataFrame:
    """Find site keys that map to more than one department, municipality, name or location."""
    tables = Tables.of(spark, data)

    def count_distinct_as(alias: str, *cols: ColumnOrName) -> Column:
        return count_distinct(*cols).cast("int").alias(alias)

    variants = distinct_before_aggregate(
        tables.turnout,
        "locality",
        "site_no",
        "dept",
        "province_no",
        "section_no",
        "site_name",
    )
    attribute_counts = variants.groupBy(site_key().alias("site")).agg(
        count_distinct_as("departments", "dept"),
        count_distinct_as("municipalities", municipality_code()),
        count_distinct_as("site_names", normalize_name("site_name")),
        F.max("dept").alias("last_dept"),
    )
    location_counts = (
        filter_valid_points(tables.site_points)
        .groupBy("site")
        .agg(count_distinct_as("locations", "x", "y"))
    )
    count_cols = ["departments", "municipalities", "site_names", "locations"]
    sites = attribute_counts.join(location_counts, "site", "left").fillna(
        {"locations": 0}
    )
    return sites.where(greatest(*count_cols) > 1).select(
        "site", *count_cols, "last_dept"
    )


def party_spellings(spark: SparkSession, data: Data) -> DataFrame:
    """List every party spelling with its votes, plus totals across all spellings with the same normalized name."""
    party_window = Window.partitionBy("normalised_party")
    return (
        Tables.of(spark, data)
        .tallies.groupBy("party")
        .agg(*totals("votes"), count_distinct("dept").cast("int").alias("departments"))
        .withColumn("normalised_party", normalize_name("party"))
        .select(
            "party",
            "normalised_party",
            slug("party").alias("party_slug"),
            "votes",
            "departments",
            count("*").over(party_window).cast("int").alias("spellings"),
            F.sum("votes").over(party_window).alias("merged_votes"),
            min_by("party", struct(-col("votes"), "party"))
            .over(party_window)
            .alias("main_spelling"),
        )
    )
