"""Tests for MinHash near-duplicate grouping, using all-pairs comparison as the reference."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ballotgrid.llm.components import connected_components
from ballotgrid.llm.minhash import shingle_sets, compute_signatures
from ballotgrid.llm.near_duplicates import group_near_duplicates
from ballotgrid.llm.reports import near_duplicates
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    to_dataframe,
    write_corpus,
)
from tests.support import values


def test_groups_match_all_pairs_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ballotgrid.llm.frames.ROWS_PER_SALT", 5)
    monkeypatch.setattr("ballotgrid.llm.near_duplicates.BLOCK_SHINGLES", 500)
    generator, texts = TextGenerator(2), []
    for length in (6, 12, 40, 120, 300):
        original = generator.words(length)
        texts += [
            generator.edited(original, edit_level * length // 150)
            for edit_level in range(8)
            for _ in range(3)
        ]
    revision, shared_prefix = generator.words(150), generator.words(80)
    texts += [revision := generator.edited(revision, 3) for _ in range(25)]
    texts += [shared_prefix + generator.words(5 + i % 20) for i in range(80)]
    texts += [
        long_doc := generator.words(20_000),
        generator.edited(long_doc, 100),
        ["SOLO"],
        ["a", "b"],
        ["a", "b", "c"],
    ]
    generator.random.shuffle(texts)
    docs = [(doc_id, generator.spaced(words)) for doc_id, words in enumerate(texts)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + EDGE_CASE_DOCUMENTS

    actual = values(near_duplicates(spark, write_corpus(tmp_path, documents=docs)))
    assert Counter(actual) == Counter(find_near_duplicate_groups(docs, 4))


def test_finds_pairs_when_neither_document_matches_bucket_center(spark, monkeypatch):
    """With one bin per band, nearly all of these texts land in the same LSH buckets, each with a single center."""
    monkeypatch.setattr("ballotgrid.llm.near_duplicates.BLOCK_SHINGLES", 2_000)
    generator, texts = TextGenerator(3), []
    shared_prefix = generator.words(200)
    for _ in range(20):
        suffix = generator.words(40)
        texts += [shared_prefix + suffix, shared_prefix + suffix + generator.words(5)]
    docs = list(enumerate(map(" ".join, texts)))
    actual = values(
        group_near_duplicates(to_dataframe(spark, docs), bands=2, band_rows=1).drop(
            "digest"
        )
    )
    assert actual == find_near_duplicate_groups(docs, 5)
    assert [component for _, _, component, _ in actual] == [
        doc_id - doc_id % 2 for doc_id in range(40)
    ]


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    estimates = []
    for trial in range(60):
        words = [f"{trial}-{i}" for i in range(size)]
        texts = pa.array(
            [" ".join(words[: size * 3 // 4]), " ".join(words[size // 4 :])]
        )
        signature_a, signature_b = compute_signatures(*shingle_sets(texts, 1), bins=192)
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)


def test_connected_components_merge_across_blocks_and_tasks(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("ballotgrid.llm.components.BLOCK_EDGES", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(0).sample(range(100), 100)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(200, 260)), (500, 500)]
    components_df = connected_components(
        spark.createDataFrame(sorted(edges), "a long, b long")
    )
    assert values(components_df) == [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 260), 999)
    ]
