"""k-means on site profiles, for all departments in the same passes.

Every pass reads all sites. Only centres (departments x groups x parties numbers) leave the executors.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    log,
    pandas_udf,
    posexplode,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from ballotgrid.functions.columns import collect_in_order
from ballotgrid.operators.condense import iter_group_matrices
from ballotgrid.workspace import materialize, scratch_scope

CentroidsByDept = dict[str, np.ndarray]

# Seeding draws this many times, each time this many candidates for every group that is wanted.
_SAMPLING_ROUNDS = 3
_OVERSAMPLING = 10
_RESTARTS = 8
_MAX_ITERATIONS = 200


def cluster_profiles(
    sites: DataFrame, groups: int, tolerance: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Split each department's sites into `groups` non-empty clusters, or one per distinct profile.

    Returns the sites with `cluster_no` and `distance` to their centre, and each cluster's `centre`,
    the mean of its profiles. Lloyd's algorithm runs until at most `tolerance` of each department's
    sites are nearer to another centre. `sites` is read once per pass, so it should be stored.
    """
    centres = _init_centroids(sites, groups)
    previous, summary = None, None
    for _ in range(_MAX_ITERATIONS):
        previous_summary, summary = summary, _summarize_clusters(
            sites, centres, previous
        )
        counts = summary.groupby("dept")[["sites", "moved"]].sum()
        if (
            previous is not None
            and (counts["moved"] <= tolerance * counts["sites"]).all()
        ):
            return _assign_clusters(sites, previous, previous_summary)
        means = {
            dept: np.stack(rows["centre"].to_numpy())
            for dept, rows in summary.groupby("dept")
        }
        emptied = [dept for dept in means if len(means[dept]) < len(centres[dept])]
        previous, centres = (
            (None, _reseed_empty_clusters(sites, means, centres))
            if emptied
            else (centres, means)
        )
    raise ArithmeticError(f"clusters did not settle in {_MAX_ITERATIONS} passes")


def _squared_distances(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Rounding hides the order in which a mean was summed, so that reruns break ties alike.
    profiles = profiles.round(12)
    return np.stack(
        [np.square(profiles - centre).sum(axis=1) for centre in centres.round(12)],
        axis=1,
    )


def _nearest_centroid(centres: CentroidsByDept) -> Column:
    """The `cluster_no` of the centre nearest to each site's profile, and the squared `gap` to it."""

    @pandas_udf("cluster_no int, gap double")
    def nearest(depts: pd.Series, profiles: pd.Series) -> pd.DataFrame:
        numbers = np.empty(len(depts), dtype=np.int32)
        gaps = np.empty(len(depts))
        for dept, rows in depts.groupby(depts).indices.items():
            distances = _squared_distances(
                np.stack(profiles.to_numpy()[rows]), centres[dept]
            )
            numbers[rows], gaps[rows] = distances.argmin(axis=1) + 1, distances.min(
                axis=1
            )
        return pd.DataFrame({"cluster_no": numbers, "gap": gaps})

    return nearest("dept", "profile")


def _summarize_clusters(
    sites: DataFrame, centres: CentroidsByDept, previous: CentroidsByDept | None = None
) -> pd.DataFrame:
    """One pass: each cluster's mean, its size, and how many of its sites `previous` put elsewhere."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (dept,), profiles in (
            group
            for batch in batches
            for group in iter_group_matrices(batch, ["dept"], "profile")
        ):
            now = _squared_distances(profiles, centres[dept]).argmin(axis=1)
            before = (
                _squared_distances(profiles, previous[dept]).argmin(axis=1)
                if previous
                else now
            )
            clusters, member = np.unique(now, return_inverse=True)
            figures = [np.ones(len(now)), now != before, *profiles.T]
            sums = np.column_stack([np.bincount(member, values) for values in figures])
            yield pa.record_batch(
                {
                    "dept": [dept] * len(clusters),
                    "cluster": clusters,
                    "sums": sums.tolist(),
                }
            )

    partial = sites.select("dept", "profile").mapInArrow(
        sum_batches, "dept string, cluster bigint, sums array<double>"
    )
    summary = (
        partial.select("dept", "cluster", posexplode("sums").alias("figure", "sum"))
        .groupBy("dept", "cluster", "figure")
        .agg(F.sum("sum").alias("sum"))
        .groupBy("dept", "cluster")
        .agg(collect_in_order("sum", "figure"))
    )
    rows = [
        (dept, cluster + 1, size, moved, np.array(shares) / size)
        for dept, cluster, (size, moved, *shares) in sorted(summary.collect())
    ]
    return pd.DataFrame(
        rows, columns=["dept", "cluster_no", "sites", "moved", "centre"]
    )


def _reseed_empty_clusters(
    sites: DataFrame, means: CentroidsByDept, wanted: CentroidsByDept
) -> CentroidsByDept:
    """Replace the centres of clusters that ran empty by the profiles farthest from all others."""
    while short := [dept for dept in means if len(means[dept]) < len(wanted[dept])]:
        candidates = sites.where(col("dept").isin(short)).withColumn(
            "gap", _nearest_centroid(means)["gap"]
        )
        farthest = candidates.groupBy("dept").agg(
            F.max(struct("gap", "profile"))["profile"]
        )
        means = means | {
            dept: np.vstack([means[dept], profile])
            for dept, profile in farthest.collect()
        }
    return means


def _assign_clusters(
    sites: DataFrame, centres: CentroidsByDept, summary: pd.DataFrame
) -> tuple[DataFrame, DataFrame]:
    rows = pa.Table.from_pandas(
        summary[["dept", "cluster_no", "centre"]], preserve_index=False
    )
    means = sites.sparkSession.createDataFrame(
        rows, "dept string, cluster_no int, centre array<double>"
    )
    squares = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(
        aggregate(squares, lit(0.0), lambda so_far, square: so_far + square)
    )
    assigned = sites.withColumn("cluster_no", _nearest_centroid(centres)["cluster_no"])
    return (
        assigned.join(means, ["dept", "cluster_no"]).withColumn("distance", distance),
        means,
    )


def _init_centroids(sites: DataFrame, groups: int) -> CentroidsByDept:
    """k-means||: pool all sites around well-spread candidates, and cluster the pools' means by their sizes."""
    pools = _summarize_clusters(
        sites, _sample_candidates(sites, _OVERSAMPLING * groups)
    )
    return {
        dept: _fit_weighted_kmeans(
            np.stack(rows["centre"].to_numpy()).round(12),
            rows["sites"].to_numpy(),
            groups,
        )
        for dept, rows in pools.groupby("dept")
    }


def _sample_candidates(sites: DataFrame, per_draw: int) -> CentroidsByDept:
    """Distinct profiles, drawn in proportion to their sites' squared distance from those drawn before."""
    drawn: dict[str, list] = {}
    uniform = (
        shiftrightunsigned(xxhash64("dept", "profile", "draw"), 12) + 0.5
    ) / 2**52
    with scratch_scope():
        profiles = materialize(sites.groupBy("dept", "profile").count())
        for draw in range(_SAMPLING_ROUNDS):
            gap = (
                _nearest_centroid(
                    {dept: np.array(found) for dept, found in drawn.items()}
                )["gap"]
                if draw
                else lit(1.0)
            )
            # The first to arrive in a race of exponential waiting times are a weighted draw.
            race = Window.partitionBy("dept").orderBy(
                -log(uniform) / (col("gap") * col("count")), "profile"
            )
            runners = profiles.withColumns({"gap": gap, "draw": lit(draw)}).where(
                "gap > 0"
            )
            winners = runners.withColumn("place", row_number().over(race)).where(
                col("place") <= per_draw
            )
            for dept, profile in sorted(winners.select("dept", "profile").collect()):
                drawn.setdefault(dept, []).append(profile)
    return {dept: np.array(found) for dept, found in drawn.items()}


def _fit_weighted_kmeans(
    means: np.ndarray, sizes: np.ndarray, groups: int
) -> np.ndarray:
    """The best of several weighted k-means++ runs."""
    if len(means) <= groups:
        return means
    random = np.random.default_rng(0)
    runs = []
    for _ in range(_RESTARTS):
        centres = random.choice(means, 1, p=sizes / sizes.sum())
        while len(centres) < groups:
            gaps = sizes * _squared_distances(means, centres).min(axis=1)
            centres = np.vstack([centres, random.choice(means, p=gaps / gaps.sum())])
        for _ in range(_MAX_ITERATIONS):
            members = (
                np.eye(groups)[_squared_distances(means, centres).argmin(axis=1)]
                * sizes[:, None]
            )
            weights = members.sum(axis=0)[:, None]
            before, centres = centres, np.where(
                weights > 0, members.T @ means / np.maximum(weights, 1), centres
            )
            if np.allclose(before, centres, atol=1e-4):
                break
        runs.append(centres)
    return min(
        runs, key=lambda centres: sizes @ _squared_distances(means, centres).min(axis=1)
    )
