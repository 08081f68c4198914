"""Tests for license phrase and notice detection."""

from collections import Counter

import pytest

from ballotgrid.llm.license_templates import CORE_PHRASES, NOTICES, LicenseTemplate
from ballotgrid.llm.licenses import scan_licenses
from ballotgrid.llm.reports import license_notices
from tests.llm.brute_force import tokenize_normalized, windows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    to_dataframe,
    write_corpus,
)
from tests.support import values

LICENSE_FRAGMENTS = [
    "Under the MIT License.",
    "under the",
    "mit license",
    "APACHE License, Version 2.0",
    "CC BY-NC",
    "cc by",
    "é",
]


def test_finds_all_core_phrase_occurrences(spark, tmp_path):
    generator = TextGenerator(6)
    texts = [
        generator.spaced(generator.random.choices(LICENSE_FRAGMENTS, k=i % 9))
        for i in range(200)
    ]
    docs = (
        list(enumerate([*texts, generator.text(30_000) + "cc by nc " * 500]))
        + EDGE_CASE_DOCUMENTS
        + [(None, "cc by nc")] * 2
    )
    expected = []
    for doc_id, text in docs:
        words = tokenize_normalized(text)
        matches = [
            (start, label)
            for label, phrase, _ in CORE_PHRASES
            for start, window in enumerate(windows(words, len(phrase.split())))
            if " ".join(window) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *start_bounds,
                labels,
                labels,
                float(bool(matches)),
            )
        )
    assert Counter(
        values(license_notices(spark, write_corpus(tmp_path, documents=docs)))
    ) == Counter(expected)


def test_edited_notice_matches_as_one_span_only_if_essential_words_are_intact(spark):
    generator = TextGenerator(7)
    words = tokenize_normalized(
        next(
            notice.wording
            for notice in NOTICES
            if notice.label == "gpl-3" and notice.essential
        )
    )
    edited_words = words[:4] + ["very", "freely"] + words[4:27] + words[30:]
    docs = [
        (1, " ".join(generator.words(10) + edited_words + generator.words(10))),
        (2, " ".join(edited_words).replace("version 3", "version 2")),
        (3, " ".join(edited_words).replace("version 3", "version 9")),
        (
            4,
            " ".join(
                words[:12]
                + generator.words(40)
                + words[12:26]
                + generator.words(40)
                + words[26:]
            ),
        ),
    ]
    notices_by_id = dict(
        values(scan_licenses(to_dataframe(spark, docs)), "doc_id", "notices")
    )
    ((start, end, _, label, score),) = notices_by_id[1]
    assert (start, end, label, score) == (
        10,
        10 + len(edited_words),
        "gpl-3",
        (len(words) - 3) / len(words),
    )
    assert [
        [notice.label for notice in notices_by_id[doc_id]] for doc_id in (2, 3, 4)
    ] == [["gpl-2"], [], []]


@pytest.mark.parametrize(
    "template",
    [
        LicenseTemplate("short", "too short"),
        LicenseTemplate("other", "a b c d", "x y z"),
    ],
)
def test_rejects_unmatchable_template(spark, template):
    with pytest.raises(Exception, match="essential part"):
        scan_licenses(to_dataframe(spark, []), [template])
