"""Aggregate party votes into standings, winners and shares.

*Votes* are long-format rows of `party`, `party_ord` (its column position in the source) and `votes`.
A *standing* is one row per unit (a site, a municipality, ...) with its `valid_votes` and a
`ranking`: an array of party votes in descending order. Votes are summed per party before they are
collected, so the array size is bounded by the number of parties regardless of the station count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, row_number, when

from ballotgrid.functions.columns import ColumnOrName, to_column
from ballotgrid.functions.keys import site_key
from ballotgrid.functions.numbers import (
    coalesce_zero,
    safe_divide,
    round_share,
    deterministic_sum,
    total,
    totals,
)
from ballotgrid.model import RACE_KEY, SITE_KEY
from ballotgrid.operators.ballots import index_ballot_parties


def filter_by_round(
    df: DataFrame, round_no: int, contest: str | None = None
) -> DataFrame:
    """Filter to one round and, optionally, one contest."""
    df = df.where(col("round_no") == round_no)
    return df if contest is None else filter_by_contest(df, contest)


def filter_by_contest(df: DataFrame, contest: str) -> DataFrame:
    """Filter to one contest, including both the first round and the runoff."""
    return df.where(col("contest") == contest)


def filter_listed_contests(df: DataFrame, contests: DataFrame) -> DataFrame:
    """Filter to the contests present in `contests`."""
    return df.join(contests, "contest", "left_semi")


def party_votes(
    votes: DataFrame, by: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Sum votes per unit and party."""
    return votes.groupBy(*by, "party").agg(
        expr("min(party_ord) AS party_ord"), *totals("votes"), *extra_aggs
    )


def compute_standings(
    votes: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each unit's standing from votes that have one row per unit and party.

    Votes with a null party count towards `valid_votes` but are not ranked.
    """
    ranking = expr(
        f"sort_array(collect_list(if(party IS NULL, NULL, {_ranking_entry_sql('party', 'party_ord', 'votes')})))"
    )
    return votes.groupBy(*by).agg(
        total("votes").alias("valid_votes"), ranking.alias("ranking"), *extra_aggs
    )


def compute_site_standings(
    tallies: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Compute the standing of every `site`. A party with only null tallies at a site has null votes.

    An initial pass indexes each race's parties. It scans the smaller `headers` table if given, which must list every party.
    """
    if ballots := index_ballot_parties(tallies if headers is None else headers):
        entries_sql = f"transform(parties, (party, slot) -> {_ranking_entry_sql('party', 'party_ord[slot]', 'votes[slot]')})"
        pivoted = ballots.pivot(tallies, SITE_KEY, votes="sum", party_ord="min").join(
            ballots.races, RACE_KEY
        )
        sites = pivoted.selectExpr(
            *SITE_KEY,
            "aggregate(votes, 0L, (so_far, more) -> so_far + coalesce(more, 0)) AS valid_votes",
            f"sort_array(filter({entries_sql}, entry -> entry.party_ord IS NOT NULL)) AS ranking",
        )
    else:
        agg_exprs = [expr("min(party_ord) AS party_ord"), expr("sum(votes) AS votes")]
        sites = compute_standings(
            tallies.groupBy(*SITE_KEY, "party").agg(*agg_exprs), SITE_KEY
        )
    return sites.withColumn("site", site_key())


def compute_site_totals(tallies: DataFrame) -> DataFrame:
    """Sum `valid_votes` per site, without building a ranking."""
    return tallies.groupBy(*SITE_KEY).agg(total("votes").alias("valid_votes"))


def explode_ranking(standings: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode standings into long-format votes, adding each party's `party_rank` within its unit."""
    entries = standings.selectExpr(
        *keep_cols, "posexplode(ranking) AS (position, entry)"
    )
    return entries.selectExpr(
        *keep_cols,
        "position + 1 AS party_rank",
        "entry.party",
        "entry.party_ord",
        "entry.votes",
    )


def roll_up_standings(
    sites: DataFrame, by: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Roll site standings up to larger areas by summing their votes.

    The site count and `count_cols` are summed in the same pass, from each site's first entry only, to avoid double counting.
    """
    entries = sites.selectExpr(
        *by, "1 AS sites", *count_cols, "posexplode_outer(ranking) AS (position, entry)"
    )
    first_entry_counts = [
        f"if(position > 0, 0, {name}) AS {name}" for name in ("sites", *count_cols)
    ]
    sum_exprs = totals("sites", *count_cols)
    return compute_standings(
        party_votes(
            entries.selectExpr(*by, *first_entry_counts, "entry.*"), by, *sum_exprs
        ),
        by,
        *sum_exprs,
    )


def entry_at_rank(rank: int = 1, ranking: ColumnOrName = "ranking") -> Column:
    """Return the ranking entry at the 1-based `rank`, or null if that party has no votes."""
    entry = get(ranking, rank - 1)
    return when(entry["votes"] > 0, entry)


def with_winner(standings: DataFrame) -> DataFrame:
    """Add each standing's plurality `winner`, with its votes and share; null if no party has votes."""
    top_entry = entry_at_rank()
    share = when(top_entry.isNotNull(), round_share(top_entry["votes"], "valid_votes"))
    return standings.withColumns(
        {
            "winner": top_entry["party"],
            "winner_votes": top_entry["votes"],
            "winner_share": share,
        }
    )


def get_party_votes(party: ColumnOrName, ranking: ColumnOrName = "ranking") -> Column:
    """Return a party's votes from a ranking, or 0 if the party is absent."""
    position = array_position(to_column(ranking)["party"], to_column(party)).cast("int")
    return coalesce_zero(get(ranking, position - 1)["votes"])


def with_valid_votes(votes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the unit's total as `valid_votes` to votes that have one row per unit and party."""
    return votes.withColumn("valid_votes", F.sum("votes").over(Window.partitionBy(*by)))


def compute_unit_shares(sites: DataFrame, scopes: DataFrame) -> DataFrame:
    """Union site and scope standings into one long-format table of parties with votes and their rounded `share`."""

    def explode_level(standings: DataFrame, level: str) -> DataFrame:
        unit_exprs = [f"'{level}' AS unit_level", f"{level} AS unit_code"]
        return standings.selectExpr(
            *RACE_KEY, *unit_exprs, "valid_votes", "inline(ranking)"
        )

    votes = (
        explode_level(sites, "site")
        .union(explode_level(scopes, "scope"))
        .where("votes > 0 AND valid_votes > 0")
    )
    return votes.withColumn("share", round_share("votes", "valid_votes"))


def rank_parties_by_share(sites: DataFrame) -> DataFrame:
    """Rank each contest's parties by the sum of their site shares, so that all sites are weighted equally.

    Sums are rounded to a lower precision before they are compared, so that 1/3 + 2/3 ties with 1.
    """
    rank_window = Window.partitionBy("contest").orderBy(
        F.round("share_sum", 9).desc(), "first_seen", "party"
    )
    return (
        explode_ranking(sites, "contest", "dept", "valid_votes")
        .groupBy("contest", "dept", "party")
        .agg(
            deterministic_sum(safe_divide("votes", "valid_votes")).alias("share_sum"),
            F.min("party_ord").alias("party_ord"),
        )
        .repartition("contest")
        .groupBy("party", "contest")
        .agg(
            expr("double(sum(share_sum)) AS share_sum"),
            expr("min(struct(dept, party_ord)) AS first_seen"),
        )
        .select(
            "contest",
            "party",
            "share_sum",
            row_number().over(rank_window).alias("party_rank"),
        )
    )


def _ranking_entry_sql(party: str, party_ord: str, votes: str) -> str:
    """Build the SQL for a ranking entry, which sorts by votes descending, then source column position, then name."""
    return f"struct(-coalesce({votes}, 0) AS deficit, {party_ord} AS party_ord, {party} AS party, {votes} AS votes)"
