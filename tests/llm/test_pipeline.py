"""End-to-end pipeline tests on a corpus with one injected case per stage. The email address is synthetic."""

import pytest

import corpus_pipeline
from tests.interruptions import stopping_at
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    to_dataframe,
    write_corpus,
)
from tests.support import list_part_files, stored, values


def test_stages_consume_upstream_output_and_interrupted_run_resumes(
    spark, tmp_path, out
):
    generator = TextGenerator(16)
    clean_docs = [(doc_id, generator.text(80)) for doc_id in range(40)]
    words = generator.words(200)
    benchmark_text = generator.text(30)
    uppercase_docs = [(doc_id, generator.text(80).upper()) for doc_id in range(40, 52)]
    # The quality filter drops the first duplicate before deduplication can pick it as the group's representative.
    duplicate_docs = [
        (60, " ".join(words).upper()),
        (61, " ".join(words)),
        (62, " ".join(generator.edited(words, 2))),
        clean_docs[3],
    ]
    text_before_email = generator.text(80)
    other_docs = [
        (70, generator.text(60) + benchmark_text),
        (71, text_before_email + "ana@example.org"),
        (72, generator.text(6_000)),
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(50)]
    docs = (
        clean_docs + uppercase_docs + duplicate_docs + other_docs + EDGE_CASE_DOCUMENTS
    )
    corpus_dir = write_corpus(
        tmp_path / "corpus",
        documents=docs,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    with stopping_at("personal_data/finished"):
        corpus_pipeline.run(spark, corpus_dir, out)
    files_before_resume = list_part_files(out / "near_duplicates")
    packed_df = corpus_pipeline.run(spark, corpus_dir, out)

    def read_injected_ids(stage: str) -> list[int]:
        return [
            doc_id
            for (doc_id,) in stored(out / stage, "doc_id")
            if doc_id == 3 or doc_id >= 40
        ]

    assert read_injected_ids("quality") == [3, 3, 61, 62, 70, 71, 72]
    assert read_injected_ids("near_duplicates") == [3, 61, 70, 71, 72]
    assert read_injected_ids("decontamination") == [3, 61, 71, 72]
    sanitized_docs = stored(out / "personal_data/attempt-2", "doc_id", "text")
    assert sanitized_docs == [
        *clean_docs,
        duplicate_docs[1],
        (71, text_before_email + "[EMAIL]"),
        other_docs[2],
    ]
    assert sorted(set(values(packed_df, "doc_id"))) == [
        (doc_id,) for doc_id, _ in sanitized_docs
    ]
    assert list_part_files(out / "near_duplicates") == files_before_resume


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "left"), list(zip(corpus_pipeline.STAGES, (1, 10, 11, 11, 15)))
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, stage, left
):
    stage_name, run_stage = stage
    text = TextGenerator(17).text(60) + "1.2.3.4"
    extra_columns = (
        "bigint(NULL) AS n_chars",
        "false AS kept",
        "true AS contaminated",
        "1 AS spans",
        "2 AS sanitized",
    )
    docs_df = to_dataframe(spark, [(1, text), *EDGE_CASE_DOCUMENTS]).selectExpr(
        "*", *extra_columns
    )
    rows = run_stage(spark, docs_df, write_corpus(tmp_path)).collect()
    assert len(rows) == left
    if stage_name != "packing":
        expected = (
            (text[:-7] + "[IP]", len(text) - 3)
            if stage_name == "personal_data"
            else (text, None)
        )
        assert (1, *expected, False, True, 1, 2) in map(tuple, rows)
