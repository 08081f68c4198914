"""Tests for PII detection and redaction of identifying terms. All addresses and numbers are synthetic."""

import random
from collections import Counter

import pytest

from ballotgrid.llm.frames import stage
from ballotgrid.llm.identifiers import IDENTIFIER_TYPE_NAMES
from ballotgrid.llm.reports import personal_data
from ballotgrid.llm.sanitization import sanitize
from tests.llm.brute_force import identifiers, find_address_leaking_terms, sha256
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    to_dataframe,
    write_corpus,
)
from tests.support import count_shuffled_rows, values

TEXT_FRAGMENTS = [
    *(
        "ana@example.org",
        "a@b.c_d@e.f",
        "x@y",
        "@",
        ".",
        "-",
        "+",
        " ",
        " ",
        "\n",
        "😀",
        "é",
        "word",
    ),
    *(
        "10.0.0.255",
        "256.1.1.1",
        "1.2.3.4.5",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
        "7",
    ),
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-9999",
        "+12 34",
        "+4222222222222",
    ),
]


def test_detected_identifiers_match_reference_patterns(spark, tmp_path):
    random_choices = random.Random(0).choices
    docs = [
        (i, "".join(random_choices(TEXT_FRAGMENTS, k=i % 12))) for i in range(400)
    ] + EDGE_CASE_DOCUMENTS
    docs += [
        (500, " ".join(random_choices(TEXT_FRAGMENTS, k=3_000))),
        (501, "1 " * 20_000),
        (502, "a@b" + ".c" * 20_000),
    ]
    expected = []
    for doc_id, text in docs:
        spans = identifiers(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in IDENTIFIER_TYPE_NAMES
                ),
                sha256(serialized),
                serialized,
            )
        )

    report = personal_data(spark, write_corpus(tmp_path, documents=docs)).collect()
    assert Counter(
        (*row[:-1], row.spans.partition(",term:")[0]) for row in report
    ) == Counter(expected)


def test_identifying_term_is_generalized_when_safe_and_otherwise_redacted(spark):
    generator = TextGenerator(1)
    unrelated_texts = [f"the cardinal wrote to {generator.text(20)}" for _ in range(60)]
    entity_texts = [
        f"{prefix} the Cardiologist of Zywiec wrote to Ana@example.org"
        for prefix in ("the", "to the", "cardinal")
    ]
    duplicate_texts = ["the quixotic cardinal 10.0.0.1"] * 3
    distant_term_text = "ana@example.org" + " to" * 50 + " Zywiec"
    docs = list(
        enumerate(
            [
                *entity_texts,
                *duplicate_texts,
                distant_term_text,
                *unrelated_texts,
                *["of"] * 30,
            ]
        )
    )
    sanitized = dict(values(sanitize(to_dataframe(spark, docs)), "doc_id", "sanitized"))

    assert sanitized[0] == "the the car* of [REMOVED] wrote to [EMAIL]"
    assert sanitized[3] == "the quixotic cardinal [IP]"
    assert sanitized[6] == "[EMAIL]" + " to" * 50 + " [REMOVED]"
    assert [sanitized[doc_id] for doc_id in range(7, 67)] == unrelated_texts


def test_terms_are_counted_and_redacted_at_any_distance_within_entity_documents(spark):
    gap = " 😀 to" * 400 + " "
    texts = [
        f"Zywiec{gap}ana@example.org{gap}ZYWIEC",
        f"of Zywiec{gap}ana@example.org{gap}",
        "Zywiec bo@example.org",
    ]
    docs = list(enumerate([*texts, *["of to"] * 100]))
    assert values(
        sanitize(to_dataframe(spark, [*docs, docs[0]])).where("doc_id < 3"),
        "doc_id",
        "sanitized",
    ) == [
        *[(0, f"[REMOVED]{gap}[EMAIL]{gap}[REMOVED]")] * 2,
        (1, f"of [REMOVED]{gap}[EMAIL]{gap}"),
        (2, "Zywiec [EMAIL]"),
    ]


def test_two_cooccurrences_in_one_document_redact_every_occurrence(spark):
    gap = " to" * 50
    text = f"Zywiec ana@example.org{gap} ana@example.org of Zywiec{gap} quixotic Zywiec"
    sanitized = dict(
        values(
            sanitize(to_dataframe(spark, enumerate([text, *["of to"] * 30]))),
            "doc_id",
            "sanitized",
        )
    )
    assert (
        sanitized[0]
        == f"[REMOVED] [EMAIL]{gap} [EMAIL] of [REMOVED]{gap} quixotic [REMOVED]"
    )


def test_tokens_inside_identifiers_do_not_inflate_term_frequency(spark):
    texts = [
        "Zywiec of 10.0.0.1",
        "to Zywiec 10.0.0.1",
        *(f"of to zywiec@{i}.example" for i in range(30)),
    ]
    sanitized = dict(
        values(sanitize(to_dataframe(spark, enumerate(texts))), "doc_id", "sanitized")
    )
    assert [sanitized[0], sanitized[1]] == ["[REMOVED] of [IP]", "to [REMOVED] [IP]"]


@pytest.mark.parametrize(
    ("max_disclosure", "broadcast_bytes"), [(0.6, -1), (1.0, 1 << 20)]
)
def test_redacted_terms_match_brute_force_reference(
    spark, configure, max_disclosure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    generator = TextGenerator(2)
    words = generator.words(400)
    emails = [f"p{i}@example.org" for i in range(12)]

    def draw_zipf(population: list[str], count: int) -> list[str]:
        return generator.random.choices(
            population, [1 / rank for rank in range(1, len(population) + 1)], k=count
        )

    docs = [
        (i, " ".join(draw_zipf(words, 12) + draw_zipf(emails, i % 3)))
        for i in range(114)
    ]
    docs += [docs[1], docs[2], (None, docs[5][1]), *EDGE_CASE_DOCUMENTS]
    expected = find_address_leaking_terms([text for _, text in docs], max_disclosure)
    assert sum(map(bool, expected)) > 10

    sanitized_rows = sanitize(to_dataframe(spark, docs), max_disclosure).collect()
    actual = [
        (row.doc_id, tuple(span[1:] for span in row.spans if span.kind == "term"))
        for row in sanitized_rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, tuple(spans)) for (doc_id, _), spans in zip(docs, expected)
    )


def test_common_terms_are_not_shuffled_per_entity_or_per_occurrence(spark, monkeypatch):
    shuffled_row_counts = []

    def stage_spy(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return stage(df)

    monkeypatch.setattr("ballotgrid.llm.sanitization.stage", stage_spy)
    common_text = "".join(f"w{i} " for i in range(100))
    email_listing = "".join(f"p{i}@example.org {common_text}" for i in range(40))
    docs = enumerate(
        [f"Zywiec {email_listing}", f"w0 Zywiec {email_listing}", *[common_text] * 30]
    )
    sanitized = dict(values(sanitize(to_dataframe(spark, docs)), "doc_id", "sanitized"))
    assert sanitized[0] == "[REMOVED] " + f"[EMAIL] {common_text}" * 40
    assert sum(shuffled_row_counts) < 40 * 100


def test_overlapping_spans_are_fully_redacted_and_other_text_is_unchanged(spark):
    long_text = "😀 plain " * 3_000
    docs = [
        (1, "call +4222222222222 now"),
        (2, f"{long_text}a@b.co {long_text}1.1.1.1"),
        (3, None),
        (4, ""),
    ]
    sanitized_df = sanitize(to_dataframe(spark, docs))
    assert values(sanitized_df, "doc_id", "spans.kind", "sanitized") == [
        (1, ["card", "phone"], "call [PHONE] now"),
        (2, ["email", "ip"], f"{long_text}[EMAIL] {long_text}[IP]"),
        (3, [], None),
        (4, [], ""),
    ]
