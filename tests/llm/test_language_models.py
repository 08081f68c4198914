"""Tests for language model scoring, using sequentially trained models as the reference."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from ballotgrid.llm.language_models import train_ppm, train_unigrams
from ballotgrid.llm.reports import language_scores
from ballotgrid.llm.scoring import score_documents
from tests.llm.brute_force import lower, split_on_whitespace
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    to_dataframe,
    write_corpus,
)
from tests.support import assert_same_rows, values


class AdaptivePpm:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = defaultdict(Counter)
        for contexts, byte in (step for text in texts for step in self.steps(text)):
            for context in contexts:
                self.counts[context][byte] += 1
                if self.counts[context][byte] > 1:
                    break

    def steps(self, text: str | None) -> list[tuple[list[bytes], int]]:
        data = b"\xff" * self.order + lower(text).encode() + b"\xff"
        depths = range(self.order, -1, -1)
        return [
            ([data[pos - depth : pos] for depth in depths], data[pos])
            for pos in range(self.order, len(data))
        ]

    def probability(self, contexts: list[bytes], byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for byte_counts in filter(None, map(self.counts.get, contexts)):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            if byte in byte_counts:
                return escape_prob * byte_counts[byte] / total
            escape_prob *= len(byte_counts) / total
            excluded |= byte_counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return math.fsum(
            math.log10(self.probability(*step)) for step in self.steps(text)
        )


def tokenize(text: str | None) -> list[str | None]:
    return [*split_on_whitespace(lower(text)), None]


def test_scores_match_reference_models(spark, tmp_path):
    generator = TextGenerator(10)
    docs = [
        (i, generator.text(i) + f"Q{i}ß" * (i % 3)) for i in range(70)
    ] + EDGE_CASE_DOCUMENTS
    held_out_ids = {
        doc_id
        for doc_id, _ in docs
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in docs if doc_id not in held_out_ids]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    ppm = AdaptivePpm(train_texts, 4)
    expected = [
        {
            "doc_id": doc_id,
            "held_out": doc_id in held_out_ids,
            "n_tokens": len(tokens := tokenize(text)),
        }
        | {
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
        }
        | {
            "base_score": sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            )
        }
        | {"score": ppm.score(text)}
        for doc_id, text in docs
    ]
    assert_same_rows(
        language_scores(spark, write_corpus(tmp_path, documents=docs)),
        expected,
        tolerance=1e-8,
    )


def test_joining_rare_events_preserves_scores_and_noise_scores_lower(
    spark, monkeypatch
):
    monkeypatch.setattr("ballotgrid.llm.scoring.HELD_COUNTS", 50)
    generator = TextGenerator(11)
    train_docs = [(doc_id, generator.text(100)) for doc_id in range(40)]
    unseen_text = generator.text(100)
    docs = [
        (1, unseen_text),
        (2, "".join(generator.random.sample(unseen_text, len(unseen_text)))),
    ]
    train_df = to_dataframe(spark, train_docs)
    models = {"bytes": train_ppm(train_df, order=2), "words": train_unigrams(train_df)}

    columns = ("doc_id", "bytes.log10", "words.log10", "words.n_known")
    low_limit_rows, high_limit_rows = (
        values(score_documents(to_dataframe(spark, docs), models, limit), *columns)
        for limit in (10, 10_000)
    )
    assert low_limit_rows == [pytest.approx(row) for row in high_limit_rows]
    assert low_limit_rows[0][1] == pytest.approx(
        AdaptivePpm([text for _, text in train_docs], 2).score(unseen_text)
    )
    assert low_limit_rows[1][1] < 2 * low_limit_rows[0][1]


def test_next_byte_probabilities_sum_to_one(spark):
    model = train_ppm(to_dataframe(spark, [(1, "abracadabra"), (2, "cabra")]), order=2)
    contexts = [int.from_bytes(context, "big") for context in (b"ra", b"xa", b"xy")]
    events_df = spark.createDataFrame(
        [(256 * context + byte,) for context in contexts for byte in range(256)],
        ["event"],
    )
    totals = Counter()
    for event, log_prob in values(model.estimate(events_df), "event", "log10"):
        totals[event // 256] += 10**log_prob
    assert list(totals.values()) == pytest.approx([1, 1, 1])
