"""Tests for text statistics and the quality rules learned from them."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from ballotgrid.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from ballotgrid.llm.reports import quality_verdicts
from tests.llm.brute_force import compute_text_statistics
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, TextGenerator, write_corpus
from tests.support import values


def test_statistics_match_brute_force_and_determine_verdict_without_labels(
    spark, tmp_path
):
    generator = TextGenerator(4)
    texts = [
        generator.spaced(
            generator.random.choices(["a", "b", "<c>", "😀", "#", "A"], k=count)
        )
        for count in range(120)
    ]
    texts += [
        "x\n \nx\n \nx\r\ny",
        generator.text(49),
        generator.text(50),
        generator.text(30_000),
        "spam " * 30_000,
    ]
    docs = list(enumerate(texts)) + EDGE_CASE_DOCUMENTS
    expected = [
        (doc_id, *(stats := compute_text_statistics(text)), not stats[-1], None)
        for doc_id, text in docs
    ]
    assert Counter(
        values(quality_verdicts(spark, write_corpus(tmp_path, documents=docs)))
    ) == Counter(expected)


def test_rules_learned_from_noisy_labels_classify_unlabeled_documents(spark, tmp_path):
    generator = TextGenerator(5)
    # Corrupt two in every eight texts, by uppercasing or by inserting symbols.
    transforms = [str.upper, lambda text: text.replace(" ", " | "), *[str] * 6]
    docs = [
        (doc_id, transforms[doc_id % 8](generator.text(60 + doc_id % 90)))
        for doc_id in range(600)
    ]
    labels = [
        (doc_id, int((doc_id % 8 > 1) != (doc_id % 67 == 0))) for doc_id in range(400)
    ]
    labels += [(None, 0), (2, None), (3, 0), (3, 1), (7_777, 0)]
    corpus_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    verdicts = values(quality_verdicts(spark, corpus_dir), "doc_id", "kept", "rule")
    assert [kept for _, kept, _ in verdicts[400:]] == [
        doc_id % 8 > 1 for doc_id in range(400, 600)
    ]
    assert len({rule for _, kept, rule in verdicts if not kept}) == 2


def test_sequential_covering_learns_conjunction_and_prunes_noise():
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(6_000) for name in "abcd"} for _ in range(2)
    )

    def is_bad(features: dict) -> np.ndarray:
        return ((features["a"] > 0.6) & (features["b"] <= 0.3)) | (features["c"] > 0.9)

    model = learn_decision_list(
        train_features, is_bad(train_features) == (rng.random(6_000) < 0.03)
    )
    rule_features = sorted(
        sorted({condition.feature for condition in rule.conditions})
        for rule in model.rules
    )
    assert (rule_features, model.default) == ([["a", "b"], ["c"]], True)
    assert (
        np.mean(
            np.any([rule.covers(test_features) for rule in model.rules], axis=0)
            == is_bad(test_features)
        )
        > 0.99
    )


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            Rule((Condition("n", True, 1.5),), True),
            Rule((Condition("n", True, 0.5),), False),
        )
    )
    features = {"n": col("id")}
    result_df = spark.range(3).select(
        "id", rules.verdict(features), rules.reason(features)
    )
    assert values(result_df) == [
        (0, True, None),
        (1, False, "n > 0.5"),
        (2, True, "n > 1.5"),
    ]
