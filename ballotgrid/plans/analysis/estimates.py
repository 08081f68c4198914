"""Intentionally approximate metrics: sketch-based aggregates and a sample-based quick count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from ballotgrid.functions.numbers import safe_divide, total
from ballotgrid.model import GOVERNOR, RACE_KEY
from ballotgrid.operators.order_statistics import sample_per_group
from ballotgrid.operators.votes import filter_by_contest, with_valid_votes
from ballotgrid.sinks.datasets import write_table
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import materialize_lookup, materialize, resolve_output_folder

DEFAULT_PERCENTILES = (5, 25, 50, 75, 95)

# Bounds a quantile's rank error at 1 / 2,000 of the row count.
_QUANTILE_ACCURACY = 2_000
# 2 ** 15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15


def turnout_quantiles_approx(
    spark: SparkSession, data: Data, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of station turnout per race, for map scales and plausibility thresholds."""
    valid_turnout = Tables.of(spark, data).turnout.where(
        "registered > 0 AND cast_votes IS NOT NULL"
    )
    fractions = [pct / 100 for pct in percentiles]
    quantiles = percentile_approx(
        expr("cast_votes / registered"), fractions, _QUANTILE_ACCURACY
    )
    races = valid_turnout.groupBy(*RACE_KEY).agg(
        count("*").alias("row_count"), quantiles.alias("turnout_rate")
    )
    exploded = races.select(
        *RACE_KEY,
        "row_count",
        inline(arrays_zip(lit(list(percentiles)).alias("pct"), "turnout_rate")),
    )
    return exploded.select(*RACE_KEY, "pct", "row_count", "turnout_rate")


def reporting_sites_approx(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the cumulative number of distinct sites and stations that have reported, by hour.

    Each hour is aggregated into HyperLogLog sketches, and the running count comes from their cumulative union.
    """
    unit_keys = {
        "sites": ["dept", "locality", "site_no"],
        "stations": ["dept", "station"],
    }
    # Avoid `date_trunc`, which depends on the session time zone.
    hour_start = expr(
        "cast(date(received_at) AS timestamp_ntz) + make_dt_interval(0, hour(received_at))"
    )
    hourly_sketches = (
        Tables.of(spark, data)
        .live_counts.groupBy("round_no", "contest", hour_start.alias("hour_start"))
        .agg(
            count("*").alias("rows"),
            *(
                hll_sketch_agg(xxhash64(*key), _SKETCH_BITS).alias(name)
                for name, key in unit_keys.items()
            ),
        )
    )
    cumulative_window = Window.partitionBy("round_no", "contest").orderBy("hour_start")
    return hourly_sketches.select(
        "round_no",
        "contest",
        "hour_start",
        F.sum("rows").over(cumulative_window).alias("rows_so_far"),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in unit_keys
        ),
    )


def quick_count(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    sample_size: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate every governor race from a simple random sample of whole stations, and write the sample."""
    tallies = filter_by_contest(Tables.of(spark, data).tallies, GOVERNOR)
    race_cols = ["round_no", "dept"]
    stations = materialize(tallies.select(*race_cols, "station").distinct())
    sample = materialize_lookup(
        sample_per_group(stations, race_cols, "station", sample_size, seed)
    )
    write_table(sample, f"{resolve_output_folder(spark, out_dir)}/quick_count/stations")

    station_counts = stations.groupBy(*race_cols).agg(count("*").alias("stations"))
    sampled_votes = (
        tallies.join(
            sample.withColumn("is_drawn", lit(True)), [*race_cols, "station"], "left"
        )
        .groupBy(*race_cols, "party")
        .agg(total(when(col("is_drawn"), col("votes"))).alias("votes"))
    )
    return (
        with_valid_votes(sampled_votes, race_cols)
        .join(station_counts, race_cols)
        .withColumn("sampled_stations", least("stations", lit(sample_size)))
        .select(
            *race_cols,
            "party",
            "stations",
            "sampled_stations",
            safe_divide("votes", "valid_votes").alias("share"),
        )
    )
