"""Tests for the FM-index and repeated passage removal, using brute-force window counts as the reference."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotgrid.llm.batches import counts_to_offsets
from ballotgrid.llm.fm_index import FmIndex
from ballotgrid.llm.repeated_passages import remove_repeated_passages
from ballotgrid.llm.reports import repeated_passages
from tests.llm.brute_force import sha256, windows, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    to_dataframe,
    write_corpus,
)
from tests.support import values


def flat(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), np.int64), counts_to_offsets(
        np.array([len(sequence) for sequence in sequences])
    )


@settings(database=None, deadline=None)
@given(
    indexed=st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=20), st.booleans()),
        min_size=1,
        max_size=5,
    ),
    streamed=st.lists(st.lists(st.integers(0, 9), max_size=20), max_size=3),
    occurrences=st.integers(1, 2),
)
def test_matching_statistics_return_longest_match_lengths(
    indexed, streamed, occurrences
):
    sequences, duplicate_flags = map(list, zip(*indexed))
    window_counts = Counter()
    for sequence, is_duplicated in indexed:
        window_counts.update(
            [window for width in range(1, 21) for window in windows(sequence, width)]
            * (1 + is_duplicated)
        )
    streamed = streamed + sequences
    expected = [
        sum(
            window_counts[tuple(sequence[start : end + 1])] >= occurrences
            for end in range(start, len(sequence))
        )
        for sequence in streamed
        for start in range(len(sequence))
    ]
    index = FmIndex(*flat(sequences), np.array(duplicate_flags))
    assert index.matching_statistics(*flat(streamed), occurrences).tolist() == expected


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    generator = TextGenerator(8)
    passage = generator.words(60)
    original = generator.words(400)
    texts = [
        generator.words(i) + passage[i % 7 : 30 + i] + generator.words(i % 40)
        for i in range(60)
    ]
    texts += [generator.edited(original, num_edits) for num_edits in range(12)]
    texts += [
        (words := generator.words(length)) + generator.words(5) + words
        for length in (34, 35, 36)
    ]
    texts += [generator.words(period) * 40 for period in (1, 2, 5, 19)] + [
        [f"w{length}"] * length for length in (35, 36)
    ]
    texts += [generator.random.choices("ab", k=500), generator.words(30_000) + original]
    return [(doc_id, generator.spaced(words)) for doc_id, words in enumerate(texts)] + [
        (None, generator.text(40))
    ] * 2


def test_removes_exactly_the_words_in_repeated_windows(spark, tmp_path, docs):
    docs = docs + EDGE_CASE_DOCUMENTS
    expected = [
        (*fields, sha256(cleaned_text))
        for *fields, cleaned_text in remove_repeated_spans(docs, 35)
    ]
    assert Counter(
        values(repeated_passages(spark, write_corpus(tmp_path, documents=docs)))
    ) == Counter(expected)


@pytest.mark.parametrize("window", [1, 12])
def test_matches_brute_force_with_small_shards_and_skewed_anchors(spark, docs, window):
    cleaned_df = remove_repeated_passages(
        to_dataframe(spark, docs[:-3]), window, shard_segments=8
    )
    assert values(
        cleaned_df, "doc_id", "n_words", "n_removed", "text"
    ) == remove_repeated_spans(docs[:-3], window)
