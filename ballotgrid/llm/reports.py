"""One report per operator, run on a full table in a corpus folder. Each has one row per document, page or piece."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    transform,
)

from ballotgrid.llm.corpus import read_table
from ballotgrid.llm.decontamination import find_contamination
from ballotgrid.llm.expressions import text_or_empty
from ballotgrid.llm.extraction import extract_main_text, train_content_model
from ballotgrid.llm.identifiers import IDENTIFIER_TYPE_NAMES
from ballotgrid.llm.language_models import train_ppm, train_unigrams
from ballotgrid.llm.license_templates import CORE_PHRASES, NOTICES
from ballotgrid.llm.licenses import scan_licenses
from ballotgrid.llm.near_duplicates import group_near_duplicates
from ballotgrid.llm.packing import pack_pieces
from ballotgrid.llm.quality import evaluate_quality, learn_quality_rules
from ballotgrid.llm.repeated_passages import remove_repeated_passages
from ballotgrid.llm.sanitization import sanitize
from ballotgrid.llm.scoring import score_documents
from ballotgrid.llm.sharding import assign_shards
from ballotgrid.llm.stages import SEQUENCE_TOKENS
from ballotgrid.llm.tokenization import Vocabulary, tokenize_pieces
from ballotgrid.workspace import frees_scratch


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII identifier counts by kind, a digest of their positions, and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return sanitize(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPE_NAMES
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_TYPE_NAMES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group (80% overlap of four-word shingles) and whether it is kept."""
    groups = group_near_duplicates(
        _read_texts(spark, folder), shingle_words=4, min_percent=80
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics and whether it passes the fixed thresholds and rules learned from `labels`."""
    docs = _read_texts(spark, folder)
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, folder, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's core license phrase positions, the labels of all its notices, and their highest score."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    core_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(CORE_PHRASES)
    )
    return scan_licenses(_read_texts(spark, folder), CORE_PHRASES + NOTICES).select(
        "doc_id",
        "n_words",
        F.size(core_notices).cast("long").alias("n_base"),
        array_min(core_notices["start"]).alias("first_word"),
        array_max(core_notices["start"]).alias("last_word"),
        format_labels(core_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are in a repeated 35-word passage, and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(_read_texts(spark, folder), window=35)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document piece's position in the 4,096-token training sequences, and a checksum of its token ids."""
    pieces = tokenize_pieces(
        _read_texts(spark, folder), Vocabulary.word_bpe(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's position in 40 shuffled shards balanced by row count, with its stored size and checksum."""
    size = (octet_length(text_or_empty()).cast("long") + 16).alias("size")
    records = _read_texts(spark, folder).select(
        "doc_id", size, crc32(text_or_empty()).alias("text_crc32")
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(records, shards=40).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


@frees_scratch
def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log10 probability under unigram and PPM models trained on 6/7 of the documents.

    A document with a null id is not held out.
    """
    docs = _read_texts(spark, folder).withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    )
    train_df = docs.where(~col("held_out"))
    models = {"words": train_unigrams(train_df), "bytes": train_ppm(train_df)}
    (train_tokens,) = models["words"].seen.agg(F.sum("count")).first()
    return score_documents(docs, models).select(
        "doc_id",
        "held_out",
        col("words.n_events").alias("n_tokens"),
        "words.n_known",
        lit(train_tokens or 0).cast("long").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("bytes.log10").alias("score"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 13-gram overlap with `benchmark`: matched words, matched items, and if it reaches 5%."""
    return find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the main text of each page, extracted by a model trained on the pages that mark up their article."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(pages, train_content_model(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
