"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from ballotgrid.llm.batches import (
    WordBatch,
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    ranges,
    rebatch_by_text_size,
)
from ballotgrid.llm.expressions import text_or_empty
from ballotgrid.llm.frames import extend_schema

WORD_CACHE_SIZE = 300_000
_WORDS_PER_CALL = 128
_TOKEN_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file for the `tokenizers` library, and the end-of-document token id.

    Set `wordwise` only if the tokenizer discards whitespace and no token depends on context across a
    whitespace boundary. Each task then caches word encodings instead of re-encoding every occurrence.
    The file is read on the driver and shipped to the executors in the task closure.
    """

    path: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def word_bpe(cls, folder: str | None = None) -> "Vocabulary":
        """Return the lowercase BPE vocabulary with end-of-word markers, from `folder` or else `TOKENIZER_DIR`."""
        return cls(
            str(Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
            end_id=1,
            wordwise=True,
        )


def tokenize_pieces(
    docs_df: DataFrame, vocabulary: Vocabulary, max_tokens: int
) -> DataFrame:
    """Tokenize `text` into one row per piece: `doc_id`, zero-based `piece`, `start`, `length` and `ids`.

    Only documents longer than `max_tokens` are split, and every piece but the last is full. `ids` holds
    little-endian uint32 values. Null and empty texts produce only the end-of-document id, and long texts
    are not truncated. Duplicate rows and null ids are processed like any other row, extra columns are
    ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_size(batches):
            encoder = encoder or (
                _CachingWordEncoder if vocabulary.wordwise else _TextEncoder
            )(tokenizer_json)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], vocabulary.end_id)
            offsets = offsets + np.arange(len(offsets))
            piece_counts = -(-np.diff(offsets) // max_tokens)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                offsets[doc_idx] + piece_idx * max_tokens, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(
                        ids, piece_offsets * _TOKEN_ID_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    schema = extend_schema(
        docs_df.select("doc_id"), "piece int, start bigint, length bigint, ids binary"
    )
    return docs_df.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        tokenize, schema
    )


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        return self._encode_strings(texts.to_pylist())

    def _encode_strings(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids), _TOKEN_ID_DTYPE
        ), counts_to_offsets(np.fromiter(map(len, ids), np.int64))


class _CachingWordEncoder(_TextEncoder):
    """Caches the token ids of the first `WORD_CACHE_SIZE` distinct words, which cover nearly all frequent ones."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        # Words never contain a newline, so a newline token can delimit the words encoded in one call.
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._separator = self._tokenizer.token_to_id("\n")
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch(texts)
        dict_array = words.spelled(np.arange(len(words))).dictionary_encode()
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encodings = np.fromiter(
            map(self._known.get, unique_words), object, len(unique_words)
        )
        if len(cache_misses := np.flatnonzero(np.equal(encodings, None))):
            encodings[cache_misses] = self._encode_words(unique_words[cache_misses])
            if len(self._known) < WORD_CACHE_SIZE:
                self._known.update(
                    zip(unique_words[cache_misses], encodings[cache_misses])
                )
        id_bytes, byte_offsets = flatten_bytes(
            pa.array(encodings, pa.large_binary()).take(dict_array.indices)
        )
        return (
            id_bytes.view(_TOKEN_ID_DTYPE),
            byte_offsets[words.bounds] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        chunks = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, _ = self._encode_strings(
            [b"\n".join(chunk).decode(errors="replace") + "\n" for chunk in chunks]
        )
        separator_idx = np.flatnonzero(ids == self._separator)
        offsets = np.concatenate(([0], separator_idx - np.arange(len(separator_idx))))
        return to_binary_array(
            np.delete(ids, separator_idx), offsets * _TOKEN_ID_DTYPE.itemsize
        ).to_numpy(zero_copy_only=False)
