"""Tests for the Feistel permutation and the shard assignment based on it."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ballotgrid.llm.reports import shard_assignment
from ballotgrid.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_corpus
from tests.support import list_part_files, values


@pytest.mark.parametrize("size", [1, 2, 5, 100, 101, 10_007])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("place", permutation.apply(col("id")))
    ids, positions, restored_ids = zip(
        *values(permuted_df.withColumn("back", permutation.invert(col("place"))))
    )
    assert tuple(sorted(positions)) == restored_ids == ids
    assert size < 10_000 or abs(np.corrcoef(ids, positions)[0, 1]) < 0.05


def test_shards_are_balanced_with_contiguous_slots(spark, tmp_path):
    docs = [(doc_id, "é" * (doc_id % 7)) for doc_id in range(333)] + EDGE_CASE_DOCUMENTS
    assignments = shard_assignment(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_docs
    ]
    assert Counter((*row[:4], row.grown_shard) for row in assignments) == Counter(
        expected
    )
    assert sorted((row.slot, row.shard) for row in assignments) == [
        divmod(position, 40) for position in range(len(docs))
    ]


def test_assignment_depends_only_on_rows_and_seed(spark, configure):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id", "map('parity', id % 2) AS extra"
    )
    columns = ("doc_id", "extra.parity", "shard", "slot")
    baseline = values(assign_shards(df, 4), *columns)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert values(assign_shards(df.repartition(5), 4), *columns) == baseline
    assert values(assign_shards(df, 4, seed=1), *columns) != baseline


def test_written_shards_are_sorted_and_slots_map_back_to_row_numbers(
    spark, configure, out
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assigned_df = assign_shards(spark.range(200).toDF("doc_id"), 3)
    assert (
        assigned_df.where(
            row_number_at(col("shard"), col("slot"), 200, 3) == col("doc_id")
        ).count()
        == 200
    )
    write_shards(assigned_df, str(out))
    slots = [
        slot
        for part_file in list_part_files(out / "shard=1")
        for slot in pq.ParquetFile(part_file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(67))
