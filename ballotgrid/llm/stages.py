"""Stages of the cleaning pipeline. Each takes a SparkSession, the current documents and the corpus folder.

Every stage except packing preserves its input columns, regardless of their names, and returns an empty result
for empty input. Texts are never truncated, and columns other than `doc_id` and `text` may hold arbitrary data.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ballotgrid.files import SharedPath
from ballotgrid.llm.corpus import read_table
from ballotgrid.llm.decontamination import find_contamination
from ballotgrid.llm.frames import PassthroughColumns
from ballotgrid.llm.near_duplicates import drop_near_duplicates
from ballotgrid.llm.packing import pack_pieces
from ballotgrid.llm.quality import evaluate_quality, learn_quality_rules
from ballotgrid.llm.sanitization import sanitize
from ballotgrid.llm.tokenization import Vocabulary, tokenize_pieces
from ballotgrid.workspace import resolve_output_folder, scratch_scope

SEQUENCE_TOKENS = 4_096

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the fixed thresholds or the rules learned from `labels`.

    Null and empty texts are dropped. Duplicate rows get the same result, and null ids do not affect filtering.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    rules = learn_quality_rules(passthrough.rows, read_table(spark, folder, "labels"))
    return passthrough.restore(evaluate_quality(passthrough.rows, rules).where("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per group.

    Duplicate rows collapse to one. Null and empty texts, and rows with a null id, are never grouped and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match `benchmark`.

    Null and empty texts are kept. Duplicate rows get the same result, and ids are ignored.
    """
    passthrough = PassthroughColumns(docs, "text")
    flagged_df = find_contamination(
        passthrough.rows, read_table(spark, folder, "benchmark")
    )
    return passthrough.restore(flagged_df.where("NOT contaminated"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Redact identifiers and the terms that reveal them, and update `n_chars`, if present, on redacted rows.

    All rows are kept, including duplicates and rows with a null id. Null and empty texts are unchanged.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    column_updates = {"text": col("sanitized")}
    if "n_chars" in docs.columns:
        sanitized_length = length("sanitized").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = when(size("spans") > 0, sanitized_length).otherwise(
            col("n_chars")
        )
    return passthrough.restore(sanitize(passthrough.rows).withColumns(column_updates))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a training sequence.

    `assemble_sequences` combines these rows into full sequences without rereading the documents.
    Null and empty texts produce a single token. Duplicate rows and rows with a null id are each packed.
    """
    pieces_df = tokenize_pieces(docs, Vocabulary.word_bpe(), SEQUENCE_TOKENS)
    return pack_pieces(pieces_df, SEQUENCE_TOKENS)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    folder: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the stages on `documents`, checkpointing each to a folder named after it under `out_dir`.

    A rerun with the same `out_dir` resumes after the last completed stage. Nothing is overwritten: each
    attempt writes to its own subfolder, and the `finished` marker file names the committed attempt.
    """
    docs = read_table(spark, folder, "documents")
    output_root = resolve_output_folder(spark, out_dir)
    for stage_name, stage_fn in stages:
        commit_marker = SharedPath(spark, f"{output_root}/{stage_name}/finished")
        if not commit_marker.exists():
            attempt_dir = f"attempt-{len(SharedPath(spark, f'{output_root}/{stage_name}').names()) + 1}"
            with scratch_scope():
                stage_fn(spark, docs, folder).write.parquet(
                    f"{output_root}/{stage_name}/{attempt_dir}"
                )
            commit_marker.publish_text(attempt_dir)
        docs = spark.read.parquet(
            f"{output_root}/{stage_name}/{commit_marker.read_text()}"
        )
    return docs
