"""Helpers for building small test corpora. All words, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
_SYLLABLES = "ka lo mi nu pe ra so ti vu xe ño zé da bi gu fo".split()

# Edge cases that every operator must handle. Their IDs sort after those of regular test documents.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "solo"),
    (9005, "Ünï ÇÖDE stays 😀😀 İ K K\x00nul \x1c end\n\n"),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (None, "a row without an id"),
    (None, None),
    (9007, "x" * 70_000),
]


class TextGenerator:
    """Seeded generator of random text in which long passages are unlikely to repeat by chance."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.random.choices(_SYLLABLES, k=self.random.randint(1, 4)))
            for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return self.spaced(self.words(count))

    def spaced(self, words: Iterable[str]) -> str:
        """Concatenate the words, appending random whitespace to each."""
        return "".join(
            word + self.random.choice([" "] * 12 + ["\n", "  ", "\t", "\r\n"])
            for word in words
        )

    def edited(self, words: list[str], num_edits: int) -> list[str]:
        """Return a copy of `words` with `num_edits` of them replaced by random words."""
        edited_words = list(words)
        for index, word in zip(
            self.random.sample(range(len(words)), num_edits), self.words(num_edits)
        ):
            edited_words[index] = word
        return edited_words


def to_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def to_dataframe(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as three Parquet files and return the corpus path. Omitted tables are written empty."""
    for name in SCHEMAS:
        (corpus_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                to_arrow_table(name, tables.get(name, [])[part::3]),
                corpus_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(corpus_dir)
