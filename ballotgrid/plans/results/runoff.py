"""Governor runoff results and their projection from the first round.

Unlike the first round, the runoff keeps every site even if its data is incomplete, and missing
counts and shares default to 0.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, sort_array, transform

from ballotgrid.functions.numbers import round_share
from ballotgrid.model import (
    FIRST_ROUND,
    GOVERNOR,
    RESULT_COUNTS,
    RUNOFF,
    SCOPE_KEY,
    STATION_KEY,
)
from ballotgrid.operators.finalists import (
    apportion_votes,
    check_finalists,
    get_configured_finalists,
    join_station_finalist_votes,
)
from ballotgrid.operators.geography import with_area_names
from ballotgrid.operators.reshape import deduplicate_by_priority
from ballotgrid.operators.results import (
    join_site_turnout,
    inherit_coordinates,
    summarize_scopes,
    with_scope_winner_share,
    with_department_scope,
)
from ballotgrid.operators.turnout import get_municipality_names_via_sites
from ballotgrid.operators.votes import (
    filter_by_contest,
    filter_by_round,
    explode_ranking,
    roll_up_standings,
    compute_site_standings,
    compute_unit_shares,
)
from ballotgrid.plans.results.first_round import (
    SITE_RESULT_COLUMNS,
    stored_site_results,
)
from ballotgrid.sinks.datasets import write_table
from ballotgrid.sinks.documents import PAGE_SIZE, page_counts, write_documents
from ballotgrid.sinks.results import (
    department_document,
    municipality_document,
    share_documents,
    site_documents,
)
from ballotgrid.sources.published import is_published
from ballotgrid.sources.tables import SCHEMAS, Data, Tables
from ballotgrid.workspace import (
    materialize_lookup,
    materialize,
    resolve_output_folder,
    run_concurrently,
    scratch_scope,
)

FOLDER = "runoff"
PROJECTION_FOLDER = "projection"


def runoff_site_results(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Compute runoff results for every site in turnout or tallies and publish them as documents per department.

    Coordinates come from the first round's site results in the same output folder, so that both
    maps agree; sites missing from that map have null coordinates. Departments without any party
    columns are reported.
    """
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)

    def aggregate_votes() -> tuple[DataFrame, DataFrame]:
        runoff_sites = materialize(_build_runoff_sites(tables))
        return runoff_sites, materialize_lookup(
            roll_up_standings(runoff_sites, SCOPE_KEY)
        )

    (sites, scopes), first_round_sites = run_concurrently(
        spark, aggregate_votes, lambda: stored_site_results(tables, out)
    )
    results = inherit_coordinates(
        with_scope_winner_share(sites, scopes), first_round_sites
    ).select(*SITE_RESULT_COLUMNS)

    documents = site_documents(
        results, "dept", page_counts(scopes, ["dept"], page_size)
    )
    problems = scopes.where("size(ranking) = 0").selectExpr(
        "dept", "'no_party_columns' AS reason"
    )
    run_concurrently(
        spark,
        lambda: write_documents(documents, f"{out}/{FOLDER}/sites"),
        lambda: write_table(problems, f"{out}/{FOLDER}/problems"),
    )
    return results


def runoff_summary(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Compute each department's runoff winner and ballot counts, and publish them with the municipality list."""
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    municipality_names = materialize_lookup(
        get_municipality_names_via_sites(
            filter_by_round(tables.turnout, RUNOFF, GOVERNOR)
        )
    )
    municipality_counts = municipality_names.groupBy("dept").agg(
        count("municipality").alias("municipalities")
    )
    summaries = summarize_scopes(_build_runoff_sites(tables)).join(
        municipality_counts, "dept", "left"
    )
    summaries = summaries.fillna(0, ["winner_share", "municipalities"])
    summaries = materialize_lookup(
        with_area_names(summaries, tables.areas, "department")
    )

    municipalities = with_area_names(municipality_names, tables.areas, "department")
    run_concurrently(
        spark,
        lambda: write_documents(
            department_document(summaries), f"{out}/{FOLDER}/departments"
        ),
        lambda: write_documents(
            municipality_document(summaries, municipalities),
            f"{out}/{FOLDER}/municipalities",
        ),
    )
    return summaries.select(
        "dept",
        "dept_name",
        "winner",
        "winner_share",
        *RESULT_COUNTS,
        "valid_rate",
        "municipalities",
    )


def runoff_party_shares(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Compute the candidates' shares per department and site, ranked by their votes in the department.

    Also publishes the shares as documents per department.
    """
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    sites = materialize(
        with_department_scope(
            compute_site_standings(filter_by_round(tables.tallies, RUNOFF, GOVERNOR))
        )
    )
    scopes = materialize_lookup(roll_up_standings(sites, SCOPE_KEY))
    party_ranks = explode_ranking(scopes, "dept").select("dept", "party", "party_rank")

    def with_share_sort_key(entry: Column) -> Column:
        return entry.withField("deficit", -round_share(entry["votes"], "valid_votes"))

    # The map treats the first of a site's tied shares as the winner, so break ties by source column order.
    sorted_sites = sites.withColumn(
        "ranking", sort_array(transform("ranking", with_share_sort_key))
    )
    documents = share_documents(
        sorted_sites,
        scopes,
        party_ranks,
        "dept",
        page_counts(scopes, ["dept"], page_size),
    )
    write_documents(documents, f"{out}/{FOLDER}/shares")
    shares = compute_unit_shares(sites, scopes).join(party_ranks, ["dept", "party"])
    return shares.select(
        "dept", "unit_level", "unit_code", "party", "votes", "share", "party_rank"
    )


def finalist_check(spark: SparkSession, data: Data) -> DataFrame:
    """Check whether each configured finalist appears in its department's governor tallies for each round."""
    tables = Tables.of(spark, data)
    tallies = filter_by_contest(tables.tallies, GOVERNOR)
    return check_finalists(
        tallies, get_configured_finalists(tables.areas), [FIRST_ROUND, RUNOFF]
    )


def two_way_projection(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Project the first-round governor vote onto the two finalists, preserving each station's valid vote total.

    Writes the projected tallies alongside the unchanged turnout. Departments with a finalist missing
    from their tallies are reported and excluded from the projection.
    """
    tables = Tables.of(spark, data)
    out = f"{resolve_output_folder(spark, out_dir)}/{PROJECTION_FOLDER}"
    turnout, tallies = (
        filter_by_round(df, FIRST_ROUND, GOVERNOR)
        for df in (tables.turnout, tables.tallies)
    )
    finalists = get_configured_finalists(tables.areas)

    missing_finalists = check_finalists(tallies, finalists, [FIRST_ROUND]).where(
        col("status") != "ok"
    )
    problems, station_votes = run_concurrently(
        spark,
        lambda: write_table(
            missing_finalists.select("dept", "finalist", col("status").alias("reason")),
            f"{out}/problems",
        ),
        lambda: materialize(join_station_finalist_votes(turnout, tallies, finalists)),
    )
    valid_finalists = finalists.join(problems, "dept", "left_anti")
    projected = apportion_votes(station_votes).join(valid_finalists, "dept")
    projected = projected.select(
        "dept",
        "station",
        "finalist_a",
        "finalist_b",
        "reported_valid",
        "votes_a",
        "votes_b",
    )
    stored_tallies, _ = run_concurrently(
        spark,
        lambda: write_table(projected, f"{out}/tallies", ["dept"]),
        lambda: write_table(
            turnout.join(valid_finalists, "dept", "left_semi"),
            f"{out}/turnout",
            ["dept"],
        ),
    )
    return stored_tallies


def projected_runoff(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Compute the projected winner of each runoff and publish it in the same format as the real runoff summary.

    This is a dry run of the runoff documents before voting starts. Output goes under the projection folder.
    """
    tables = Tables.of(spark, data)
    out = resolve_output_folder(spark, out_dir)
    projected = two_way_projection(spark, tables, out)
    turnout = spark.read.schema(SCHEMAS["turnout"]).parquet(
        f"{out}/{PROJECTION_FOLDER}/turnout"
    )
    turnout = turnout.withColumn("round_no", lit(RUNOFF))

    stations = deduplicate_by_priority(
        turnout.select(*STATION_KEY, "locality", "site_no"),
        STATION_KEY,
        ["locality", "site_no"],
    )
    unpivot_expr = "stack(2, finalist_a, 0, votes_a, finalist_b, 1, votes_b) AS (party, party_ord, votes)"
    tallies = materialize(
        stations.join(projected, ["station", "dept"]).selectExpr(
            *stations.columns, unpivot_expr
        )
    )
    projected_tables = tables.replacing(turnout=turnout, tallies=tallies)
    return runoff_summary(spark, projected_tables, f"{out}/{PROJECTION_FOLDER}").drop(
        "municipalities"
    )


@scratch_scope()
def published_folder(
    spark: SparkSession, tables: Tables, out: str, anew: bool = False
) -> str:
    """Publish any missing runoff documents, or all of them if `anew` is set, and return their folder."""
    jobs = {
        "sites": runoff_site_results,
        "shares": runoff_party_shares,
        "departments": runoff_summary,
        "municipalities": runoff_summary,
    }
    pending_jobs = {
        job
        for name, job in jobs.items()
        if anew or not is_published(spark, f"{out}/{FOLDER}/{name}")
    }
    run_concurrently(spark, *(partial(job, spark, tables, out) for job in pending_jobs))
    return f"{out}/{FOLDER}"


def _build_runoff_sites(tables: Tables) -> DataFrame:
    turnout, tallies = (
        filter_by_round(df, RUNOFF, GOVERNOR) for df in (tables.turnout, tables.tallies)
    )
    return with_department_scope(
        join_site_turnout(turnout, compute_site_standings(tallies), "full")
    )
