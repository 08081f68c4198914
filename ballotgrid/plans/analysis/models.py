"""Models of the governor vote, trained per department on site-level data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from ballotgrid.functions.keys import site_key
from ballotgrid.model import FIRST_ROUND, GOVERNOR, RUNOFF
from ballotgrid.operators.clustering import cluster_profiles
from ballotgrid.operators.finalists import (
    get_configured_finalists,
    aggregate_finalist_votes,
    two_way_share,
)
from ballotgrid.operators.profiles import (
    collect_ballot_parties,
    explode_by_party,
    with_profile,
)
from ballotgrid.operators.regression import fit_linear, predict, within_unit_interval
from ballotgrid.operators.snapshots import get_latest_snapshot_rows, explode_party_votes
from ballotgrid.operators.votes import filter_by_round, compute_site_standings
from ballotgrid.sinks.datasets import write_table
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import materialize, resolve_output_folder

FOLDER = "models"

_SITE_KEY = ["site", "dept"]


def vote_transfer_model(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Estimate the fraction of each first-round party's voters who chose the first finalist in the runoff.

    Fits an ecological regression of the sites' two-way runoff share on their first-round shares, weighted by
    runoff votes, with every rate constrained to [0, 1]. The rates are persisted for later projections.
    """
    tables = Tables.of(spark, data)
    output_path = resolve_output_folder(spark, out_dir)
    runoff = filter_by_round(tables.tallies, RUNOFF, GOVERNOR).withColumn(
        "site", site_key()
    )
    sites = materialize(
        _get_first_round_sites(tables).join(
            _compute_runoff_splits(tables, runoff), _SITE_KEY
        )
    )
    parties = collect_ballot_parties(sites)

    dept_totals = sites.groupBy("dept").agg(
        count("*").alias("sites"), F.sum("weight").alias("weight")
    )
    fits = fit_linear(with_profile(sites, parties), ["dept"], within_unit_interval)
    rates = explode_by_party(
        fits.join(parties, "dept").join(dept_totals, "dept"),
        "coefficients",
        "transfer_rate",
    )
    rates = rates.selectExpr(
        "dept",
        "party",
        "sites",
        "transfer_rate",
        "sqrt(squared_error / weight) AS fit_error",
    )
    return write_table(rates, f"{output_path}/{FOLDER}/transfer_rates")


def runoff_forecast(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Predict the first finalist's runoff share at sites that have not yet reported in the live count.

    The model is a least-squares fit of the reported sites' two-way share on their first-round shares. It is
    persisted, and the unreported sites are scored from the persisted copy.
    """
    tables = Tables.of(spark, data)
    output_path = resolve_output_folder(spark, out_dir)
    latest = get_latest_snapshot_rows(
        filter_by_round(tables.live_counts, RUNOFF, GOVERNOR)
    )
    reported = explode_party_votes(latest, "dept", site_key().alias("site"))
    sites = materialize(
        _get_first_round_sites(tables).join(
            _compute_runoff_splits(tables, reported), _SITE_KEY, "left"
        )
    )
    training = sites.where(col("target").isNotNull()).withColumn("weight", lit(1))
    parties = collect_ballot_parties(training)

    training_counts = training.groupBy("dept").agg(count("*").alias("training_sites"))
    fits = (
        fit_linear(with_profile(training, parties), ["dept"])
        .join(parties, "dept")
        .join(training_counts, "dept")
    )
    model = write_table(fits, f"{output_path}/{FOLDER}/runoff_forecast")
    clamped_share = least(greatest(predict(), lit(0.0)), lit(1.0))
    unreported = with_profile(sites.where(col("target").isNull()), model)
    return unreported.select(
        "dept", "site", "training_sites", clamped_share.alias("predicted_share")
    )


def site_profile_clusters(
    spark: SparkSession, data: Data, out_dir: str | None = None, num_clusters: int = 5
) -> DataFrame:
    """Cluster each department's sites by their first-round shares, and write the centroids."""
    sites = materialize(_get_first_round_sites(Tables.of(spark, data)))
    parties = collect_ballot_parties(sites)
    profiles = materialize(
        with_profile(sites, parties).select(*_SITE_KEY, "valid_votes", "profile")
    )
    assignments, centroids = cluster_profiles(profiles, num_clusters)
    centroid_shares = explode_by_party(
        centroids.join(parties, "dept"), "centre", "share"
    )
    write_table(
        centroid_shares,
        f"{resolve_output_folder(spark, out_dir)}/{FOLDER}/cluster_centres",
    )
    return assignments.select("dept", "site", "valid_votes", "cluster_no", "distance")


def _get_first_round_sites(tables: Tables) -> DataFrame:
    sites = compute_site_standings(
        filter_by_round(tables.tallies, FIRST_ROUND, GOVERNOR)
    )
    return sites.where("valid_votes > 0").select(*_SITE_KEY, "valid_votes", "ranking")


def _compute_runoff_splits(tables: Tables, votes: DataFrame) -> DataFrame:
    """Return the finalists' combined runoff votes as `weight` and the first finalist's share as `target`, per site."""
    sites = aggregate_finalist_votes(
        votes, get_configured_finalists(tables.areas), ["site"]
    ).where("a + b > 0")
    return sites.select(
        *_SITE_KEY, expr("a + b AS weight"), two_way_share("a", "b").alias("target")
    )
