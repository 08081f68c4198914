"""Tests for Wu-Manber contamination search, using a brute-force search as the reference."""

from collections import Counter

import pytest

from ballotgrid.llm.decontamination import find_contamination
from ballotgrid.llm.reports import benchmark_overlap
from tests.llm.brute_force import compute_benchmark_overlap, sha256
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    to_dataframe,
    write_corpus,
)
from tests.support import values


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    generator = TextGenerator(12)
    items = [generator.words(length) for length in (2, 3, 5, 12, 13, 14, 30, 60)] + [
        ["Solo"],
        ["la"] * 20,
    ]
    prefix = generator.words(5)
    suffix = generator.words(5)
    items += [prefix + generator.words(3) + suffix for _ in range(6)] + [
        items[7][10:40]
    ]
    benchmark = [(item_id, " ".join(words)) for item_id, words in enumerate(items)]
    benchmark += [
        (20, None),
        (21, "..."),
        (None, "a row without"),
        benchmark[4],
        (4, "same row twice"),
    ]

    texts = []
    for i in range(150):
        excerpt = generator.random.choice(items)[i % 3 :]
        texts.append(
            generator.text(i * 7 % 300)
            + generator.random.choice([", ", " ", "-"]).join(excerpt).title()
        )
    texts += [
        " ".join(items[4][:6]),
        " ".join(items[4][6:]),
        " ".join(prefix + ["x", "y", "z"] + suffix),
    ]
    texts += ["w " * padding + " ".join(items[4]) for padding in (247, 248)] + [
        generator.text(20_000) + "la " * 400
    ]
    return list(enumerate(texts)) + EDGE_CASE_DOCUMENTS, benchmark


def test_benchmark_overlap_matches_brute_force(spark, tmp_path, corpus):
    docs, benchmark = corpus
    expected = []
    for doc_id, text in docs:
        n_words, n_hit, item_ids = compute_benchmark_overlap(text, benchmark)
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                sha256(",".join(item_ids)),
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    result_df = benchmark_overlap(
        spark, write_corpus(tmp_path, documents=docs, benchmark=benchmark)
    )
    assert Counter(values(result_df)) == Counter(expected)


def test_splitting_benchmark_into_blocks_preserves_matches(spark, corpus):
    docs, benchmark = corpus[0][:155], corpus[1]
    result_df = find_contamination(
        to_dataframe(spark, docs),
        to_dataframe(spark, benchmark, "benchmark"),
        block_bytes=500,
    )
    expected = [
        (doc_id, *compute_benchmark_overlap(text, benchmark)) for doc_id, text in docs
    ]
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
