"""Per-site feature vectors of vote shares, used as model input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    sort_array,
    transform,
)

from ballotgrid.operators.votes import get_party_votes
from ballotgrid.workspace import materialize_lookup


def collect_ballot_parties(sites: DataFrame) -> DataFrame:
    """Return, for each `dept`, the sorted array of `parties` that appear in its sites' rankings."""
    dept_parties = sites.select(
        "dept", explode("ranking.party").alias("party")
    ).distinct()
    return materialize_lookup(
        dept_parties.groupBy("dept").agg(
            sort_array(collect_list("party")).alias("parties")
        )
    )


def with_profile(sites: DataFrame, parties: DataFrame) -> DataFrame:
    """Add `profile`, the site's vote share for each of its department's `parties`. Sites must have valid votes."""
    profile = transform(
        "parties", lambda party: get_party_votes(party) / col("valid_votes")
    )
    return sites.join(parties, "dept").withColumn("profile", profile)


def explode_by_party(models: DataFrame, vector_col: str, output_col: str) -> DataFrame:
    """Explode a vector aligned with `parties` into one row per `party`, with its value in `output_col`."""
    pairs = arrays_zip(col("parties").alias("party"), col(vector_col).alias(output_col))
    return models.select("*", inline(pairs)).drop("parties", vector_col)
