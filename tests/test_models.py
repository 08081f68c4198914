"""Tests that compare fitted models with NumPy results on the full dataset and with held-out results."""

import math

import numpy as np
import pandas as pd
import pytest

from ballotgrid.operators.calibration import calibrate_odds
from ballotgrid.operators.clustering import cluster_profiles
from ballotgrid.plans.analysis.comparisons import calibrated_swing
from ballotgrid.plans.analysis.models import (
    runoff_forecast,
    site_profile_clusters,
    vote_transfer_model,
)
from tests.support import query_reference_rows, stored, values


def load_governor_votes(tables_dir: str, round_no: int) -> dict[str, pd.DataFrame]:
    """Return a site-by-party vote matrix for each department, with NaN where a party has no row."""
    votes_pdf = pd.DataFrame(query_reference_rows("site_votes", tables_dir)).query(
        f"contest == 'gobernador' and round_no == {round_no}"
    )
    return {
        dept: votes.pivot(index="site", columns="party", values="votes")
        for dept, votes in votes_pdf.groupby("dept")
    }


def compute_vote_shares(votes: pd.DataFrame) -> pd.DataFrame:
    sites_with_votes = votes[votes.sum(axis=1) > 0].dropna(axis=1, how="all")
    return sites_with_votes.div(sites_with_votes.sum(axis=1), axis=0).fillna(0)


def load_runoff_splits(
    tables_dir: str, runoff_votes: dict[str, pd.DataFrame]
) -> dict[str, pd.DataFrame]:
    """Return the finalists' combined votes and finalist A's share by department and site, skipping zero totals."""
    splits = {}
    for department in query_reference_rows("departments", tables_dir):
        if department["finalist_a"] and department["dept"] in runoff_votes:
            finalist_votes = (
                runoff_votes[department["dept"]]
                .reindex(columns=[department["finalist_a"], department["finalist_b"]])
                .fillna(0)
            )
            split = pd.DataFrame(
                {
                    "weight": finalist_votes.sum(axis=1),
                    "target": finalist_votes.iloc[:, 0] / finalist_votes.sum(axis=1),
                }
            )
            splits[department["dept"]] = split.query("weight > 0")
    return splits


def test_calibration_handles_extreme_odds(spark):
    rows = [("far", 1, 10**12, 10, 5), ("sweep", 3, 4, 10, 10)]
    sites_df = spark.createDataFrame(
        rows, "name string, a long, b long, weight long, observed long"
    )
    assert values(calibrate_odds(sites_df, ["name"]), "odds_factor") == [
        (pytest.approx(1e12, rel=1e-12),),
        (None,),
    ]


def test_site_clustering_converges_and_is_deterministic(spark, election, out):
    assignments_df = site_profile_clusters(spark, election, out)
    assignments_pdf = assignments_df.toPandas()
    within_sum_of_squares = 0
    total_sum_of_squares = 0
    centroid_rows = stored(
        out / "models/cluster_centres", "dept", "cluster_no", "party", "share"
    )
    centroids = {row[:3]: row[3] for row in centroid_rows}
    for dept, votes in load_governor_votes(election, 1).items():
        profiles = compute_vote_shares(votes)
        sites = (
            assignments_pdf[assignments_pdf["dept"] == dept]
            .set_index("site")
            .sort_index()
        )
        assert list(sites.index) == list(profiles.index)
        means = profiles.groupby(sites["cluster_no"]).mean()
        assert list(means.index) == list(
            range(1, min(5, len(profiles.drop_duplicates())) + 1)
        )
        assert all(
            centroids[(dept, *key)] == pytest.approx(share)
            for key, share in means.stack().items()
        )
        distances = np.linalg.norm(
            profiles.to_numpy()[:, None] - means.to_numpy(), axis=2
        )
        assert sites["distance"].to_numpy() == pytest.approx(
            distances[np.arange(len(sites)), sites["cluster_no"] - 1]
        )
        assert (distances.min(axis=1) < sites["distance"] - 1e-9).sum() <= 0.01 * len(
            sites
        )
        within_sum_of_squares += np.square(sites["distance"]).sum()
        total_sum_of_squares += np.square(profiles - profiles.mean()).to_numpy().sum()
    assert within_sum_of_squares <= 0.6 * total_sum_of_squares
    columns = ["dept", "site", "cluster_no"]
    assert values(site_profile_clusters(spark, election), *columns) == values(
        assignments_df, *columns
    )


def test_rare_profile_gets_its_own_cluster(spark):
    rows = [("1", [1.0, 0.0])] * 3000 + [
        ("1", [0.5, 0.5]),
        ("1", [0.0, 1.0]),
        ("2", [1.0]),
    ]
    assignments_df, _ = cluster_profiles(
        spark.createDataFrame(rows, "dept string, profile array<double>"), groups=5
    )
    actual = set(values(assignments_df, "dept", "cluster_no", "distance"))
    assert actual == {("1", 1, 0), ("1", 2, 0), ("1", 3, 0), ("2", 1, 0)}
