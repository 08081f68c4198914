"""Tests that token pieces match the tokenizer's output and packing plans use a near-minimal number of sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ballotgrid.llm.packing import assemble_sequences, pack_pieces
from ballotgrid.llm.packing_plan import plan_layouts
from ballotgrid.llm.reports import packed_pieces
from ballotgrid.llm.stages import pack_documents
from ballotgrid.llm.tokenization import Vocabulary, tokenize_pieces
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    to_dataframe,
    write_corpus,
)


def expected_pieces(
    docs: list[tuple], vocabulary: Vocabulary, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary.path)
    pieces = []
    for doc_id, text in docs:
        token_ids = np.array(
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                vocabulary.end_id,
            ],
            "<u4",
        )
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, start // capacity, start, len(piece), piece.tobytes())
            )
    return pieces


def test_pieces_match_tokenizer_and_are_packed_contiguously(spark, tmp_path):
    generator = TextGenerator(9)
    texts = [generator.text(generator.random.randint(1, 1_200)) for _ in range(120)]
    texts += [
        "a " * 4_095,
        "a " * 4_096,
        generator.text(9_000),
        "It's é ́x ΟΔΟΣ <|endoftext|>y 12 z",
    ]
    docs = list(enumerate(texts)) + EDGE_CASE_DOCUMENTS
    packed_rows = packed_pieces(spark, write_corpus(tmp_path, documents=docs)).collect()

    expected = [
        (*piece, zlib.crc32(token_ids))
        for *piece, token_ids in expected_pieces(docs, Vocabulary.word_bpe(), 4_096)
    ]
    assert Counter(row[:5] for row in packed_rows) == Counter(expected)
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= 4_096
    assert len(sequences) <= sum(row.length for row in packed_rows) / 4_096 + 2


def test_packing_stage_retains_token_ids_for_sequence_assembly(spark, tmp_path):
    generator = TextGenerator(10)
    docs = [(1, generator.text(30)), (2, generator.text(6_000)), *EDGE_CASE_DOCUMENTS]
    packed_df = pack_documents(spark, to_dataframe(spark, docs), str(tmp_path))
    pieces = packed_df.orderBy("offset").collect()
    assert Counter(row[:5] for row in pieces) == Counter(
        expected_pieces(docs, Vocabulary.word_bpe(), 4_096)
    )

    sequences = defaultdict(bytes)
    for row in pieces:
        assert len(sequences[row.sequence_id]) == 4 * row.offset
        sequences[row.sequence_id] += row.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_assembled_sequences_round_trip_token_ids_with_custom_tokenizer(spark):
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50_256
    )
    docs = [(i, TextGenerator(i).text(i)) for i in range(40)]
    sequences_df = assemble_sequences(
        pack_pieces(tokenize_pieces(to_dataframe(spark, docs), vocabulary, 64), 64)
    )
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * (start + length)])
        for row in sequences_df.collect()
        for doc_id, start, length in zip(
            row.doc_ids, accumulate(row.lengths, initial=0), row.lengths
        )
    ]
    assert Counter(unpacked) == Counter(
        (piece[0], piece[-1]) for piece in expected_pieces(docs, vocabulary, 64)
    )


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            8,
        )


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9)),
    st.sampled_from([0.1, 0.25]),
    st.integers(1, 40),
)
def test_plan_allocates_exactly_one_slot_per_piece(histogram, small_share, num_groups):
    slot_counts = Counter()
    for count, slots in plan_layouts(histogram, 60, small_share, num_groups):
        assert (
            count > 0 and 0 < sum(length * repeats for length, repeats in slots) <= 60
        )
        for length, repeats in slots:
            slot_counts[length] += count * repeats
    assert slot_counts == histogram


def test_configuration_packing_beats_best_fit_on_adversarial_input():
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    sequence_counts = [
        sum(count for count, _ in plan_layouts(histogram, 100, small_share, 50))
        for small_share in (0.2, 1)
    ]
    assert sequence_counts == [9_000, 11_000]


def test_packs_billion_pieces_within_half_percent_of_lower_bound():
    sample_lognormal = random.Random(0).lognormvariate
    length_counts = Counter(
        int(sample_lognormal(6.5, 1)) % 4_096 + 1 for _ in range(50_000)
    )
    histogram = {length: 20_000 * count for length, count in length_counts.items()}
    num_sequences = sum(count for count, _ in plan_layouts(histogram, 4_096, 0.25, 256))
    assert (
        num_sequences
        <= 1.005 * sum(length * count for length, count in histogram.items()) / 4_096
    )
