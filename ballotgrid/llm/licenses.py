"""License notice detection by n-gram diagonal voting, using only column expressions.

Each word trigram shared by a document and a template votes for a diagonal: its position in the document
minus its position in the template. All votes from a verbatim notice fall on one diagonal. Each inserted
or deleted word shifts the remaining votes to an adjacent diagonal.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    instr,
    isnull,
    lag,
    least,
    left,
    lit,
    posexplode,
    raise_error,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ballotgrid.functions.columns import evaluate_once, record
from ballotgrid.llm.expressions import (
    ALPHANUMERIC_WORD_PATTERN,
    ascii_lower,
    fingerprint,
    find_matches,
    text_or_empty,
)
from ballotgrid.llm.frames import PassthroughColumns, disable_broadcast
from ballotgrid.llm.license_templates import TEMPLATES, LicenseTemplate
from ballotgrid.workspace import frees_scratch, materialize_lookup

NGRAM_SIZE = 3


@frees_scratch
def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    max_drift: int = 6,
) -> DataFrame:
    """Add `n_words` and the license `notices` found in each `text`, ordered by position.

    Each notice has a word range from `start` to `end` (exclusive), its `template` index, a `label` and a
    `score`: the fraction of template words matched in order, which must be at least `min_score`. Up to
    `max_drift` words may be inserted or deleted at any one position. Matching ignores ASCII case and
    ASCII punctuation. A template must have at least three words.

    Null and empty texts have no words or notices, and long texts are not truncated. All templates that
    match at the same position are reported. Duplicate rows and rows with null ids each get the result for
    their own text. Empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed = passthrough.rows.withColumn("document", fingerprint("doc_id", "text"))
    template_ngrams = materialize_lookup(
        _build_template_ngrams(docs.sparkSession, templates)
    )
    votes = _explode_ngrams(keyed, "text", "document").join(template_ngrams, "hash")
    spans = _verify_bands(
        _merge_diagonals(_group_by_diagonal(votes), max_drift), min_score
    )
    notice = struct("start", "end", "template", "label", "score")
    notices = spans.groupBy("document").agg(
        sort_array(collect_list(notice)).alias("notices")
    )

    with_counts = keyed.withColumn(
        "n_words",
        regexp_count(text_or_empty(), lit(ALPHANUMERIC_WORD_PATTERN)).cast("long"),
    )
    result = with_counts.join(
        disable_broadcast(notices), "document", "left"
    ).withColumn("notices", coalesce("notices", array()))
    return passthrough.restore(result, "n_words", "notices")


def _words(text_col: str) -> Column:
    return find_matches(ascii_lower(text_or_empty(text_col)), ALPHANUMERIC_WORD_PATTERN)


def _explode_ngrams(df: DataFrame, text_col: str, *keep_cols: str) -> DataFrame:
    """Return one row per n-gram of `NGRAM_SIZE` words, with columns `gram`, `position` and `hash`."""
    ngram_count = greatest(size("words") - NGRAM_SIZE + 1, lit(0))
    shifted_words = (
        F.slice("words", i + 1, ngram_count).alias(f"word_{i}")
        for i in range(NGRAM_SIZE)
    )
    tokenized = df.select(*keep_cols, evaluate_once(_words(text_col)).alias("words"))
    ngrams = tokenized.select(
        *keep_cols, posexplode(arrays_zip(*shifted_words)).alias("position", "gram")
    )
    return ngrams.withColumn("hash", xxhash64("gram"))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the n-grams of all templates, each with its position (`place`) and template metadata (`about`)."""

    def normalize_and_pad(text_col: str) -> Column:
        return concat(lit(" "), array_join(_words(text_col), " "), lit(" "))

    templates_json = json.dumps(
        [
            {"template": index, **template._asdict()}
            for index, template in enumerate(templates)
        ]
    )
    schema = (
        "array<struct<template int, label string, wording string, essential string>>"
    )
    df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(templates_json), schema))
    )
    df = df.withColumns(
        {"verbatim": isnull("essential"), "essential": coalesce("essential", "wording")}
    )

    offset = instr(normalize_and_pad("wording"), normalize_and_pad("essential"))
    essential_ngram_count = size(_words("essential")) - NGRAM_SIZE + 1
    metadata = {
        "label": "label",
        "verbatim": "verbatim",
        "words": size(_words("wording")),
        "first_essential": regexp_count(
            left(normalize_and_pad("wording"), offset - 1), lit(" ")
        ),
        "essential_grams": essential_ngram_count,
    }
    error_message = concat(
        lit(f"the essential part must be {NGRAM_SIZE} or more words of the template: "),
        "wording",
    )
    validated = when(
        (offset > 0) & (essential_ngram_count > 0), record(metadata)
    ).otherwise(raise_error(error_message))
    with_metadata = df.withColumn("about", evaluate_once(validated))
    ngrams = _explode_ngrams(with_metadata, "wording", "template", "about")
    return ngrams.withColumnsRenamed({"position": "place", "gram": "sought"})


def _group_by_diagonal(votes: DataFrame) -> DataFrame:
    vote = record(
        {"position": "position", "place": "place", "same": col("gram") == col("sought")}
    )
    diagonal = (col("position") - col("place")).alias("diagonal")
    return votes.groupBy("document", "template", "about", diagonal).agg(
        collect_set(vote).alias("votes")
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands and collect each band's votes in document order."""
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    same_band = ~col("about.verbatim") & (
        col("diagonal") - lag("diagonal").over(window) <= max_drift
    )
    banded = diagonals.withColumn(
        "band", F.sum(when(same_band, 0).otherwise(1)).over(window)
    )
    votes = sort_array(flatten(collect_list("votes")))
    return banded.groupBy("document", "template", "about", "band").agg(
        votes.alias("votes")
    )


def _verify_bands(bands: DataFrame, min_score: float) -> DataFrame:
    """Return spans for bands that match every essential n-gram and reach `min_score`, ignoring hash collisions."""

    def extend_chain(acc: Column, vote: Column) -> Column:
        doc_end = vote["position"] + NGRAM_SIZE
        template_end = vote["place"] + NGRAM_SIZE
        new_words = least(
            doc_end - acc["end"], template_end - acc["place"], lit(NGRAM_SIZE)
        )
        extended = record(
            {"end": doc_end, "place": template_end, "words": acc["words"] + new_words}
        )
        return when(new_words > 0, extended).otherwise(acc)

    votes = F.filter("votes", lambda vote: vote["same"])
    metadata = col("about")
    chain = aggregate(
        votes,
        record({name: lit(0) for name in ("end", "place", "words")}),
        extend_chain,
    )
    essential_positions = sequence(
        metadata["first_essential"],
        metadata["first_essential"] + metadata["essential_grams"] - 1,
    )
    spans = bands.where(
        size(array_except(essential_positions, votes["place"])) == 0
    ).select(
        "document",
        "template",
        "about.label",
        get(votes, 0)["position"].cast("long").alias("start"),
        chain["end"].cast("long").alias("end"),
        (chain["words"] / metadata["words"]).alias("score"),
    )
    return spans.where(col("score") >= min_score)
