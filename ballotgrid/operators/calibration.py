"""Calibrate odds so that projected site results sum to an observed total."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    exp,
    expr,
    log,
    pandas_udf,
    sort_array,
    when,
)

from ballotgrid.functions.numbers import totals

# Odds within a bin differ from its centre by at most 3.2%, and 0.032 ** 11 is below double
# precision. Ratios of two 64-bit counts fall into fewer than 1,400 bins.
_BINS_PER_LOG_UNIT = 16
_SERIES_TERMS = 11
_LOG_FACTOR_RANGE = 100.0
_BISECTION_STEPS = 60


def calibrate_odds(sites_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Solve `sum(weight * k*a / (k*a + b)) = sum(observed)` for the `odds_factor` k of each group.

    `a`, `b` and `weight` must be positive. The factor is null unless the observed total lies
    strictly between 0 and the total weight.

    Root finding directly on the sites would need one scan per iteration. Instead, sites are binned by
    their odds r = b / a. With r = c * (1 + d) for bin centre c, a site's term is a geometric series
    in d, so the per-bin sums of `weight * d ** j` give the group total for any k to full
    precision. This needs a single aggregation, and root finding runs on the bins.
    """

    @pandas_udf("double")
    def solve_udf(bins: pd.Series, observed: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _solve_odds_factor(np.stack(group_bins), target)
                for group_bins, target in zip(bins, observed)
            ]
        )

    odds = col("b") / col("a")
    bin_centre = exp(F.round(log(odds) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT)
    moments = [
        expr(f"sum(weight * pow(deviation, {power}))") for power in range(_SERIES_TERMS)
    ]
    binned_df = (
        sites_df.withColumn("centre", bin_centre)
        .withColumn("deviation", odds / col("centre") - 1)
        .groupBy(*group_cols, "centre")
        .agg(
            count("*").alias("sites"),
            *totals("weight", "observed"),
            array("centre", *moments).alias("bin"),
        )
        .groupBy(*group_cols)
        .agg(
            *totals("sites", "weight", "observed"),
            sort_array(collect_list("bin")).alias("bins"),
        )
    )
    odds_factor = when(
        expr("0 < observed AND observed < weight"), solve_udf("bins", "observed")
    )
    return binned_df.withColumn("odds_factor", odds_factor).drop("bins")


def _solve_odds_factor(bins: np.ndarray, target: float) -> float:
    """Find k by bisection on log k. Each row of `bins` is a bin centre followed by its moments."""
    centres, moments = bins[:, :1], bins[:, 1:]
    powers = np.arange(moments.shape[1])
    low, high = -_LOG_FACTOR_RANGE, _LOG_FACTOR_RANGE
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        factor = np.exp(mid)
        projected = (
            factor
            / (factor + centres)
            * (-centres / (factor + centres)) ** powers
            * moments
        ).sum()
        low, high = (mid, high) if projected < target else (low, mid)
    return float(np.exp((low + high) / 2))
