"""Linear least squares per group, in one pass over the rows (tall-and-skinny QR)."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    lit,
    pandas_udf,
    sqrt,
    transform,
    zip_with,
)

from ballotgrid.operators.condense import reduce_to_matrices

# Singular values below this fraction of the largest one are treated as rounding noise.
_RANK_TOLERANCE = 1e-12

Solver = Callable[[np.ndarray, np.ndarray], np.ndarray]


def minimum_norm(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the least-squares coefficients, choosing the minimum-norm solution if there are several."""
    return np.linalg.lstsq(features, target, rcond=_RANK_TOLERANCE)[0]


def within_unit_interval(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the least-squares coefficients constrained to [0, 1], using an active-set method.

    Each iteration steps towards the optimum of the free coefficients and fixes the first to hit a bound.
    At that optimum, the fixed coefficient with the steepest feasible descent is freed. The method stops
    when freeing a coefficient would no longer improve the fit.
    """
    num_features = features.shape[1]
    coefficients = np.full(num_features, 0.5)
    is_free = np.ones(num_features, dtype=bool)
    tolerance = _RANK_TOLERANCE * np.square(features).sum()
    for _ in range(100 * num_features):
        step = np.zeros(num_features)
        step[is_free] = minimum_norm(
            features[:, is_free], target - features @ coefficients
        )
        step_limits = np.divide(
            (step > 0) - coefficients,
            step,
            out=np.full(num_features, np.inf),
            where=step != 0,
        )
        coefficients = np.clip(coefficients + min(1.0, step_limits.min()) * step, 0, 1)
        if step_limits.min() < 1:
            blocking_index = step_limits.argmin()
            coefficients[blocking_index], is_free[blocking_index] = (
                step[blocking_index] > 0,
                False,
            )
            continue
        kkt_violations = (
            features.T
            @ (target - features @ coefficients)
            * np.where(coefficients == 0, 1, -1)
            * ~is_free
        )
        if kkt_violations.max() <= tolerance:
            return coefficients
        is_free[kkt_violations.argmax()] = True
    raise ArithmeticError("bounded least squares did not converge")


def fit_linear(
    df: DataFrame, group_cols: Sequence[str], solver: Solver = minimum_norm
) -> DataFrame:
    """Regress `target` on `profile` for each group, without an intercept, and return the `coefficients`.

    Rows are weighted by `weight`, and `squared_error` is the weighted sum of squared residuals.
    Each task reduces its rows to the R factor of a QR decomposition, which has the same least-squares
    solutions but only as many rows as columns.
    """

    @pandas_udf("coefficients array<double>, squared_error double")
    def solve_udf(r_factors: pd.Series) -> pd.DataFrame:
        fits = []
        for r_factor in map(np.stack, r_factors):
            features = r_factor[:, :-1]
            target = r_factor[:, -1]
            coefficients = solver(features, target)
            fits.append(
                (coefficients, np.square(features @ coefficients - target).sum())
            )
        return pd.DataFrame(fits, columns=["coefficients", "squared_error"])

    weighted_vector = transform(
        array_append("profile", col("target")), lambda value: value * sqrt("weight")
    )
    r_factors = reduce_to_matrices(
        df.withColumn("vector", weighted_vector),
        group_cols,
        lambda matrix: np.linalg.qr(matrix, mode="r"),
    )
    return r_factors.select(*group_cols, solve_udf("matrix").alias("fit")).select(
        *group_cols, "fit.*"
    )


def predict() -> Column:
    """Return the dot product of `profile` and `coefficients`."""
    terms = zip_with(
        "profile", "coefficients", lambda share, coefficient: share * coefficient
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
