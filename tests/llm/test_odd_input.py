"""Contract tests shared by the operators: empty tables, column name collisions and native query plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from ballotgrid.llm import reports
from ballotgrid.llm.decontamination import find_contamination
from ballotgrid.llm.extraction import PRIOR_MODEL, extract_main_text
from ballotgrid.llm.language_models import train_unigrams
from ballotgrid.llm.licenses import scan_licenses
from ballotgrid.llm.near_duplicates import drop_near_duplicates
from ballotgrid.llm.packing import pack_pieces
from ballotgrid.llm.quality import evaluate_quality, learn_quality_rules
from ballotgrid.llm.repeated_passages import remove_repeated_passages
from ballotgrid.llm.sanitization import sanitize
from ballotgrid.llm.scoring import score_documents
from ballotgrid.llm.sharding import assign_shards
from tests.llm.corpus import to_dataframe, write_corpus

NATIVE_REPORTS = [
    reports.personal_data,
    reports.quality_verdicts,
    reports.license_notices,
    reports.shard_assignment,
]
OTHER_REPORTS = [
    reports.near_duplicates,
    reports.repeated_passages,
    reports.packed_pieces,
    reports.language_scores,
    reports.benchmark_overlap,
    reports.page_texts,
]

# Names the operators use for intermediate columns, plus some that require quoting.
PASSTHROUGH_COLUMNS = "document count counts row salt words place range terms repeated carried_3 score_0 a.b".split() + [
    "x y"
]
# Operators, each keyed by one of its output columns.
OPERATORS = {
    "spans": sanitize,
    "kept": lambda df: evaluate_quality(
        df, learn_quality_rules(df, df.selectExpr("doc_id", "1 AS quality"))
    ),
    "notices": scan_licenses,
    "n_removed": remove_repeated_passages,
    "offset": lambda df: pack_pieces(
        df.withColumns({"piece": lit(0), "length": lit(3)}), 8
    ),
    "shard": lambda df: assign_shards(df, 2),
    "score": lambda df: score_documents(df, {"score": train_unigrams(df)}),
    "n_hit": lambda df: find_contamination(df, df.withColumn("item_id", lit(1))),
    "confidence": lambda df: extract_main_text(
        df.withColumn("html", col("text")), PRIOR_MODEL
    ),
}


@pytest.fixture
def crowded(spark):
    """Return one document with a null column and the passthrough columns, each set to its own name."""
    extra_columns = [lit(name).alias(name) for name in PASSTHROUGH_COLUMNS]
    return to_dataframe(spark, [(1, "some words")]).select(
        "*", *extra_columns, lit(None).cast("string").alias("lang")
    )


@pytest.mark.parametrize("report", NATIVE_REPORTS + OTHER_REPORTS)
def test_empty_tables_return_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("result", OPERATORS)
def test_operators_overwrite_output_columns_and_preserve_others(crowded, result):
    annotated_df = OPERATORS[result](crowded.withColumn(result.upper(), lit("stale")))
    (row,) = annotated_df.collect()
    assert [row[name] for name in (*PASSTHROUGH_COLUMNS, "lang")] == [
        *PASSTHROUGH_COLUMNS,
        None,
    ]
    assert result in annotated_df.columns and "stale" not in tuple(row)


def test_drop_near_duplicates_preserves_columns_and_deduplicates_identical_rows(
    crowded,
):
    assert drop_near_duplicates(crowded.union(crowded)).collect() == crowded.collect()


@pytest.mark.parametrize("report", NATIVE_REPORTS)
def test_native_operators_avoid_python_execution_and_cross_joins(
    spark, tmp_path, monkeypatch, capsys, report
):
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (writer._df.explain(), original_parquet(writer, path)),
    )
    report(spark, write_corpus(tmp_path, documents=[(1, "some words")])).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
