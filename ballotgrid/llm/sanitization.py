"""Redaction of personal data (PII) and of terms that could re-identify it. Uses column expressions only.

Each identifier is a protected entity with information content IC = -log p(entity). A term in the same text has
pointwise mutual information PMI = log p(entity, term) / (p(entity) p(term)) with it. The term's disclosure score
is PMI / IC: 0 if they are independent, and 1 if the term occurs only with that entity. Probabilities are
fractions of all documents.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    repeat,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from ballotgrid.functions.columns import evaluate_once, record
from ballotgrid.llm.expressions import fingerprint, let, find_matches, text_or_empty
from ballotgrid.llm.frames import (
    PassthroughColumns,
    disable_broadcast,
    join_salted,
    stage,
)
from ballotgrid.llm.identifiers import entity_key, find_identifiers
from ballotgrid.llm.spans import find_spans, replace_spans
from ballotgrid.operators.salting import SaltedTable
from ballotgrid.workspace import frees_scratch

REDACTION_PLACEHOLDER = "[REMOVED]"
_TERM_PATTERN = r"[\p{L}\p{N}\p{M}]++"


def truncated(term: Column) -> Column:
    """Generalize a term to its first three characters plus a `*` wildcard. Null for terms of up to three characters."""
    return when(F.length(term) > 3, concat(substring(term, 1, 3), lit("*")))


@frees_scratch
def sanitize(
    docs: DataFrame,
    max_disclosure: float = 0.8,
    min_contexts: int = 2,
    generalize: Callable[[Column], Column] = truncated,
) -> DataFrame:
    """Add the `spans` to redact in each `text`, and the `sanitized` text.

    Identifiers are replaced by their kind, such as `[EMAIL]`. A term is also redacted throughout a text that
    contains an identifier if its disclosure score for that identifier is at least `max_disclosure` and the two
    co-occur at least `min_contexts` times in the corpus. Within one text, the co-occurrence count is the smaller
    of their two counts. Texts with the same wording count once, since duplicates add no evidence. The term is
    replaced by `generalize(term)` if that is non-null and below the threshold, and by `[REMOVED]` otherwise.
    Each span has `kind`, `start`, `end` and `replacement`; identifier spans precede term spans. Texts without
    an identifier are left unchanged.

    Null texts have no spans and stay null, empty texts stay empty, and long texts are searched in full.
    Where spans overlap, their union is redacted. Duplicate rows and rows with a null id count as documents
    and are sanitized like any other. Empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_df = passthrough.rows.withColumn("document", fingerprint("doc_id", "text"))
    annotated_df = keyed_df.withColumn(
        "identifiers", evaluate_once(find_identifiers(text_or_empty()))
    )

    n_docs = docs.count()
    pii_docs = stage(_get_rows_with_identifiers(annotated_df))
    mentions = stage(
        _count_entity_mentions(pii_docs, min_contexts).withColumn(
            "ceiling", _max_doc_frequency(n_docs, max_disclosure)
        )
    )
    occurrences = stage(_count_form_occurrences(pii_docs, mentions, generalize))
    cooccurrences = stage(
        _join_cooccurrences(
            _filter_rare_forms(annotated_df, occurrences, min_contexts, generalize),
            mentions,
        )
    )
    revealing_pairs = stage(
        _compute_disclosure_scores(cooccurrences, n_docs, min_contexts).where(
            col("disclosure") >= max_disclosure
        )
    )
    term_spans = stage(
        _find_revealing_term_spans(pii_docs, cooccurrences, revealing_pairs, generalize)
    )

    def to_span(identifier: Column) -> Column:
        return _make_span(
            identifier["kind"],
            identifier,
            concat(lit("["), upper(identifier["kind"]), lit("]")),
        )

    spans = concat(transform("identifiers", to_span), coalesce("terms", array()))
    docs_with_spans = annotated_df.join(
        disable_broadcast(term_spans), "document", "left"
    ).withColumn("spans", spans)
    sanitized = replace_spans(
        col("text").cast("string"), col("spans"), lambda span, _: span["replacement"]
    )
    return passthrough.restore(
        docs_with_spans.withColumn("sanitized", sanitized), "spans", "sanitized"
    )


def _make_span(kind: Column, offsets: Column, replacement: Column) -> Column:
    return record(
        {
            "kind": kind,
            "start": offsets["start"],
            "end": offsets["end"],
            "replacement": replacement,
        }
    )


def _mask_identifiers() -> Column:
    """Replace the `identifiers` in `text` with spaces, so that no part of an identifier is extracted as a term."""
    return replace_spans(
        text_or_empty(), col("identifiers"), lambda _, length: repeat(lit(" "), length)
    )


def _extract_terms(text: Column) -> Column:
    return transform(find_matches(text, _TERM_PATTERN), lambda term: lower(term))


def _distinct_term_forms(
    terms: Column, generalize: Callable[[Column], Column]
) -> Column:
    """Return the distinct terms together with their distinct generalizations."""

    def add_generalizations(distinct_terms: Column) -> Column:
        return array_union(
            distinct_terms,
            array_compact(transform(distinct_terms, lambda term: generalize(term))),
        )

    return let(array_distinct(terms), add_generalizations)


def _get_rows_with_identifiers(annotated_df: DataFrame) -> DataFrame:
    """Return each `row` with identifiers, its `entities`, its masked text (`blanked`) and a hash of its terms (`wording`)."""
    pii_docs = annotated_df.where(size("identifiers") > 0).select(
        monotonically_increasing_id().alias("row"),
        "document",
        transform(
            "identifiers", lambda identifier: fingerprint(entity_key(identifier))
        ).alias("entities"),
        _mask_identifiers().alias("blanked"),
    )
    return pii_docs.withColumn("wording", xxhash64(_extract_terms(col("blanked"))))


def _count_entity_mentions(pii_docs: DataFrame, min_contexts: int) -> DataFrame:
    """Count the `mentions` per `row` and `entity`, and add the entity's document frequency as `with_entity`.

    Entities with fewer than `min_contexts` mentions cannot reach the co-occurrence threshold and are dropped.
    """
    mentions = pii_docs.select("row", "wording", explode("entities").alias("entity"))
    mentions = mentions.groupBy("row", "wording", "entity").agg(
        count("*").alias("mentions")
    )
    entity_counts = _count_recurring_keys(
        mentions, ["entity"], col("mentions"), min_contexts
    )
    mentions = join_salted(
        mentions,
        disable_broadcast(entity_counts),
        "entity",
        spread_by="row",
        counts=entity_counts,
    )
    return mentions.withColumnRenamed("count", "with_entity")


def _count_recurring_keys(
    df: DataFrame, key_cols: list[str], occurrences: Column, min_contexts: int
) -> DataFrame:
    """Return the row `count` of each key whose `occurrences`, deduplicated by `wording`, total at least `min_contexts`."""
    wording_counts = df.groupBy(*key_cols, "wording").agg(
        count("*").alias("count"), F.max(occurrences).alias("times")
    )
    key_counts = wording_counts.groupBy(*key_cols).agg(
        F.sum("count").alias("count"), F.sum("times").alias("contexts")
    )
    return key_counts.where(col("contexts") >= min_contexts).drop("contexts")


def _max_doc_frequency(n_docs: int, max_disclosure: float) -> Column:
    """Return the document frequency above which a form cannot reveal the entity, even if it occurs in all its documents.

    This is the disclosure formula solved for the form's frequency, plus one so that rounding excludes no candidates.
    """
    return (
        col("with_entity")
        * F.pow(lit(n_docs) / col("with_entity"), lit(1 - max_disclosure))
        + 1
    )


def _count_form_occurrences(
    pii_docs: DataFrame, mentions: DataFrame, generalize: Callable[[Column], Column]
) -> DataFrame:
    """Count the `uses` of each `form` (term or generalization) per `row` with mentions, with the row's maximum `ceiling`."""
    max_frequencies = stage(
        mentions.groupBy("row").agg(F.max("ceiling").alias("ceiling"))
    )
    texts = pii_docs.join(disable_broadcast(max_frequencies), "row")
    term_counts = (
        texts.withColumn("term", explode(_extract_terms(col("blanked"))))
        .groupBy("row", "ceiling", "term")
        .count()
    )
    forms = term_counts.withColumn(
        "form", explode(_distinct_term_forms(array("term"), generalize))
    )
    return forms.groupBy("row", "ceiling", "form").agg(F.sum("count").alias("uses"))


def _filter_rare_forms(
    annotated_df: DataFrame,
    occurrences: DataFrame,
    min_contexts: int,
    generalize: Callable[[Column], Column],
) -> DataFrame:
    """Keep the forms rare enough to reveal an entity in their row, and add their document frequency as `with_form`.

    Forms with fewer than `min_contexts` occurrences cannot reach the co-occurrence threshold and need not be counted.
    """
    forms = occurrences.groupBy("form").agg(
        count("*").alias("count"), F.sum("uses").alias("uses")
    )
    forms = SaltedTable(
        forms.where(col("uses") >= min_contexts).withColumn("row_count", col("count")),
        ["form"],
    )
    candidate_forms, _ = forms.screen(
        annotated_df.select(
            explode(
                _distinct_term_forms(_extract_terms(_mask_identifiers()), generalize)
            ).alias("form")
        )
    )
    doc_frequencies = candidate_forms.groupBy("form").agg(count("*").alias("with_form"))

    joined_df = join_salted(
        occurrences,
        disable_broadcast(doc_frequencies),
        "form",
        spread_by="row",
        counts=forms.stored,
    )
    return stage(joined_df.where("with_form <= ceiling").drop("ceiling"))


def _join_cooccurrences(occurrences: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join each entity mention to the forms in the same row that are rare enough to reveal it."""
    return (
        join_salted(occurrences, disable_broadcast(mentions), "row", spread_by="form")
        .where("with_form <= ceiling")
        .drop("ceiling")
    )


def _compute_disclosure_scores(
    cooccurrences: DataFrame, n_docs: int, min_contexts: int
) -> DataFrame:
    """Compute the `disclosure` score of each (`entity`, `form`) pair that co-occurs at least `min_contexts` times."""
    key_cols = ["entity", "with_entity", "form", "with_form"]
    pairs = _count_recurring_keys(
        cooccurrences, key_cols, least("mentions", "uses"), min_contexts
    ).withColumnRenamed("count", "together")
    information_content = log(lit(n_docs) / col("with_entity"))
    pmi = information_content + log(col("together") / col("with_form"))
    return pairs.select(
        "entity",
        "form",
        "together",
        try_divide(pmi, information_content).alias("disclosure"),
    )


def _find_revealing_term_spans(
    pii_docs: DataFrame,
    cooccurrences: DataFrame,
    revealing_pairs: DataFrame,
    generalize: Callable[[Column], Column],
) -> DataFrame:
    """Return, per `document`, the spans of all `terms` that reveal one of its entities."""
    pair_key = fingerprint("entity", "form").alias("pair")
    revealing_pairs = revealing_pairs.select(pair_key, col("together").alias("count"))
    row_pairs = cooccurrences.select("row", "form", pair_key)
    revealing_forms = join_salted(
        row_pairs,
        disable_broadcast(revealing_pairs),
        "pair",
        "row",
        "left_semi",
        counts=revealing_pairs,
    )
    revealing_forms = stage(revealing_forms.select("row", "form").distinct())

    texts = pii_docs.join(
        disable_broadcast(revealing_forms.select("row").distinct()), "row", "left_semi"
    )
    terms = texts.select(
        "row", "document", inline(find_spans(col("blanked"), _TERM_PATTERN))
    )
    terms = terms.withColumn("term", lower("value")).withColumn(
        "general", generalize(col("term"))
    )
    candidates = terms.withColumn(
        "form", explode(array_compact(array("term", "general")))
    )
    # Few words have a revealing form, so prefilter to drop most rows before the shuffle.
    candidates, _ = SaltedTable(
        revealing_forms.groupBy("form").agg(count("*").alias("row_count")), ["form"]
    ).screen(candidates)
    matches = candidates.join(
        disable_broadcast(revealing_forms), ["row", "form"], "left_semi"
    )

    flagged_spans = matches.groupBy(
        "document", struct("start", "end").alias("place"), "general"
    ).agg(
        bool_or(col("form") == col("term")).alias("term_fails"),
        bool_or(col("form") == col("general")).alias("general_fails"),
    )
    replacement = when(~col("general_fails"), col("general")).otherwise(
        REDACTION_PLACEHOLDER
    )
    spans = sort_array(collect_list(_make_span(lit("term"), col("place"), replacement)))
    return (
        flagged_spans.where("term_fails").groupBy("document").agg(spans.alias("terms"))
    )
