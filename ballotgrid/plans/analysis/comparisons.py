"""Comparisons between parties, between contests and between the first round and the runoff."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    least,
    lit,
    map_from_entries,
    min_by,
    struct,
    when,
)

from ballotgrid.functions.numbers import coalesce_zero, total, totals
from ballotgrid.model import (
    COUNCIL,
    FIRST_ROUND,
    GOVERNOR,
    MAYOR,
    RACE_KEY,
    RUNOFF,
    SCOPE_KEY,
)
from ballotgrid.operators.calibration import calibrate_odds
from ballotgrid.operators.finalists import (
    get_configured_finalists,
    aggregate_finalist_votes_by_round,
    two_way_share,
)
from ballotgrid.operators.results import join_sites, with_scope
from ballotgrid.operators.turnout import get_site_locations, sum_site_turnout
from ballotgrid.operators.votes import (
    filter_by_contest,
    filter_by_round,
    entry_at_rank,
    explode_ranking,
    compute_site_standings,
    compute_standings,
)
from ballotgrid.sources.tables import Data, Tables
from ballotgrid.workspace import materialize_lookup, materialize

_SITE_KEY = ["locality", "site_no", "dept"]
_MUNICIPALITY_KEY = ["dept", "municipality"]


def scope_margins(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the winner, runner-up, margin and number of sites the winner carried for every scope with votes."""
    tables = Tables.of(spark, data)
    sites = with_scope(
        join_sites(
            compute_site_standings(tables.tallies), get_site_locations(tables.turnout)
        ),
        tables.contests,
    )
    party_totals = (
        explode_ranking(
            sites.withColumn("most_votes", entry_at_rank()["votes"]),
            *SCOPE_KEY,
            "most_votes",
        )
        .groupBy(*SCOPE_KEY, "party")
        .agg(
            F.min("party_ord").alias("party_ord"),
            *totals("votes"),
            expr("count_if(party_rank = 1) AS sites"),
            expr("count_if(votes = most_votes) AS carried"),
        )
    )
    scopes = compute_standings(
        party_totals,
        SCOPE_KEY,
        *totals("sites"),
        expr("sum(greatest(votes, 0)) AS ranked_total"),
        map_from_entries(collect_list(struct("party", "carried"))).alias("carried"),
    )
    winner = entry_at_rank(1)
    runner_up = entry_at_rank(2)
    margin_votes = winner["votes"] - coalesce_zero(runner_up["votes"])
    return scopes.where("ranked_total > 0").select(
        *RACE_KEY,
        "scope",
        winner["party"].alias("winner"),
        runner_up["party"].alias("runner_up"),
        margin_votes.alias("margin_votes"),
        (margin_votes / col("ranked_total")).alias("margin"),
        "sites",
        col("carried")[winner["party"]].alias("sites_carried"),
    )


def split_ticket(spark: SparkSession, data: Data) -> DataFrame:
    """Compare the mayor and council votes per municipality, using only sites with votes in both contests."""
    tables = Tables.of(spark, data)
    contests = {"mayor": MAYOR, "council": COUNCIL}

    def get_leading_party(office: str) -> Column:
        is_on_ballot = col(f"{office}_ord").isNotNull()
        return min_by(
            "party", when(is_on_ballot, struct(-col(office), f"{office}_ord", "party"))
        )

    def build_pivot_aggs(office: str) -> list[Column]:
        matches_contest = col("contest") == contests[office]
        votes = when(matches_contest, col("votes"))
        party_ord = when(matches_contest, col("party_ord"))
        return [total(votes).alias(office), F.min(party_ord).alias(f"{office}_ord")]

    tallies = filter_by_round(tables.tallies, FIRST_ROUND).where(
        col("contest").isin(*contests.values())
    )
    site_window = Window.partitionBy(*_SITE_KEY)
    # Count each site once by flagging only its alphabetically first party.
    site_flags = {
        "voted_in_both": least(
            F.sum("mayor").over(site_window), F.sum("council").over(site_window)
        )
        > 0,
        "is_split": get_leading_party("mayor").over(site_window)
        != get_leading_party("council").over(site_window),
        "counts_site": col("party") == F.min("party").over(site_window),
    }
    return (
        tallies.groupBy(*_SITE_KEY, "party")
        .agg(*build_pivot_aggs("mayor"), *build_pivot_aggs("council"))
        .withColumns(site_flags)
        .where("voted_in_both")
        .join(
            get_site_locations(filter_by_round(tables.turnout, FIRST_ROUND, MAYOR)),
            _SITE_KEY,
        )
        .groupBy(*_MUNICIPALITY_KEY, "party")
        .agg(
            *totals(*contests),
            *(F.min(f"{office}_ord").alias(f"{office}_ord") for office in contests),
            expr("count_if(counts_site) AS sites"),
            expr("count_if(counts_site AND is_split) AS split_sites"),
            expr("sum(abs(mayor - council)) AS vote_gap"),
        )
        .groupBy(*_MUNICIPALITY_KEY)
        .agg(
            *totals("sites"),
            *(
                get_leading_party(office).alias(f"{office}_winner")
                for office in contests
            ),
            *totals("split_sites", "vote_gap"),
        )
    )


def runoff_swing(spark: SparkSession, data: Data) -> DataFrame:
    """Compare the finalists' two-way share and turnout between rounds per municipality, and count flipped sites."""
    tables = Tables.of(spark, data)

    def get_round_turnout(round_no: int, *extra_cols: str) -> DataFrame:
        sites = sum_site_turnout(filter_by_round(tables.turnout, round_no, GOVERNOR))
        count_exprs = [
            f"cast_votes AS cast_{round_no}",
            f"registered AS registered_{round_no}",
        ]
        return sites.selectExpr(*_SITE_KEY, *extra_cols, *count_exprs)

    share_1 = two_way_share(F.sum("a_1"), F.sum("b_1"))
    share_2 = two_way_share(F.sum("a_2"), F.sum("b_2"))
    return (
        _get_finalist_site_votes(tables)
        .where("a_1 + b_1 > 0 AND a_2 + b_2 > 0")
        .join(get_round_turnout(FIRST_ROUND, "municipality"), _SITE_KEY)
        .join(get_round_turnout(RUNOFF), _SITE_KEY)
        .groupBy(*_MUNICIPALITY_KEY)
        .agg(
            count("*").alias("sites"),
            share_1.alias("share_1"),
            share_2.alias("share_2"),
            (share_2 - share_1).alias("swing"),
            expr("try_divide(sum(cast_1), sum(registered_1)) AS turnout_1"),
            expr("try_divide(sum(cast_2), sum(registered_2)) AS turnout_2"),
            expr("count_if(sign(a_1 - b_1) * sign(a_2 - b_2) < 0) AS flipped_sites"),
        )
    )


def projection_error(spark: SparkSession, data: Data) -> DataFrame:
    """Measure the proportional projection's site-level error against the actual runoff, per department."""
    sites = materialize(_get_finalist_site_votes(Tables.of(spark, data)))
    dept_shares = sites.groupBy("dept").agg(
        two_way_share(F.sum("a_1"), F.sum("b_1")).alias("dept_share")
    )
    projected = coalesce(two_way_share("a_1", "b_1"), "dept_share", lit(0.5))
    actual = two_way_share("a_2", "b_2")
    weight = col("a_2") + col("b_2")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    return (
        sites.where(weight > 0)
        .join(materialize_lookup(dept_shares), "dept")
        .groupBy("dept")
        .agg(
            count("*").alias("sites"),
            weighted_mean(projected).alias("projected_share"),
            weighted_mean(actual).alias("actual_share"),
            weighted_mean(F.abs(projected - actual)).alias("mean_error"),
            count_if((projected - 0.5) * (actual - 0.5) < 0).alias("wrong_calls"),
        )
    )


def calibrated_swing(spark: SparkSession, data: Data) -> DataFrame:
    """Fit a uniform shift in the finalists' first-round odds that reproduces the runoff result, per municipality."""
    tables = Tables.of(spark, data)
    sites = (
        _get_finalist_site_votes(tables)
        .selectExpr(
            *_SITE_KEY, "a_1 AS a", "b_1 AS b", "a_2 + b_2 AS weight", "a_2 AS observed"
        )
        .where("least(a, b, weight) > 0")
        .join(
            get_site_locations(filter_by_round(tables.turnout, FIRST_ROUND, GOVERNOR)),
            _SITE_KEY,
        )
    )
    return calibrate_odds(sites, _MUNICIPALITY_KEY).withColumnsRenamed(
        {"weight": "runoff_votes", "observed": "votes_a"}
    )


def _get_finalist_site_votes(tables: Tables) -> DataFrame:
    return aggregate_finalist_votes_by_round(
        filter_by_contest(tables.tallies, GOVERNOR),
        get_configured_finalists(tables.areas),
    )
