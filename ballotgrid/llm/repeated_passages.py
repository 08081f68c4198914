"""Passage-level deduplication of a corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the corpus is sharded by content.
The anchor (minimizer) of a window of words is the minimum hash of the shorter n-grams inside it. Consecutive
windows with the same anchor form a segment, and segments are partitioned into shards by anchor. Identical
windows share an anchor and so land in the same shard, where each segment is matched against the shard's index.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    struct,
    when,
    xxhash64,
)

from ballotgrid.llm.batches import (
    WORD_SPANS_TYPE,
    WordBatch,
    combine_hashes,
    ngram_hashes,
    to_list_array,
    ranges,
    run_start_mask,
    rebatch_by_text_size,
    rebatch_by_group,
    with_columns,
)
from ballotgrid.llm.expressions import fingerprint
from ballotgrid.llm.fm_index import FmIndex
from ballotgrid.llm.frames import (
    PassthroughColumns,
    extend_schema,
    disable_broadcast,
    join_salted,
    stage,
)
from ballotgrid.workspace import frees_scratch

_POSITION_MASK = np.uint64((1 << 32) - 1)
_HASH_RANGE = 1 << 16


@frees_scratch
def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_segments: int = 4_000
) -> DataFrame:
    """Remove from each `text` every sequence of `window` words that occurs more than once in the corpus.

    Words are split on whitespace and compared without normalization. All occurrences are removed, including
    repeats within one document, and all are detected on the original input. `text` is replaced by the remaining
    words joined by single spaces. Adds `n_words`, `n_removed` and `removed_spans` (the removed word ranges).

    A shard holds about `shard_segments` distinct segments. If a skewed anchor has more than that, its windows
    are partitioned individually by their own hash, so shard size does not grow with the corpus.

    Null and empty texts become empty strings with no words, and long texts are not truncated. Repeated rows
    count as duplicates regardless of their ids, which may be null. Empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_df = passthrough.rows.withColumns(
        {"text": col("text").cast("string"), "document": fingerprint("doc_id", "text")}
    )
    segments = _find_candidate_segments(
        keyed_df.select("document", "text"), window, shard_segments
    )
    repeats = stage(_search_shards(segments, window, shard_segments))

    segment_offsets = segments.select(
        "document", "offset", fingerprint("words").alias("segment")
    )
    matches = join_salted(
        segment_offsets,
        repeats.drop("count"),
        "segment",
        spread_by="document",
        counts=repeats,
    )
    span = struct(
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    spans = stage(matches.groupBy("document").agg(collect_set(span).alias("repeated")))

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            words = WordBatch(chunk["text"])
            removed_mask = words.marked(chunk["repeated"])
            n_removed = words.count(removed_mask)
            yield with_columns(
                chunk.drop_columns("repeated"),
                text=words.joined(
                    np.flatnonzero(~removed_mask), words.counts - n_removed
                ).cast(pa.string(), safe=False),
                n_words=words.counts,
                n_removed=n_removed,
                removed_spans=words.spans(removed_mask),
            )

    docs_with_spans = keyed_df.join(disable_broadcast(spans), "document", "left").drop(
        "document"
    )
    schema = extend_schema(
        docs_with_spans.drop("repeated"),
        f"n_words bigint, n_removed bigint, removed_spans {WORD_SPANS_TYPE}",
    )
    return passthrough.restore(
        docs_with_spans.mapInArrow(remove_spans, schema),
        "n_words",
        "n_removed",
        "removed_spans",
    )


class _Segments(NamedTuple):
    """Per-segment arrays: text index, first word index, window count, anchor, whether the anchor recurs, and hash."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurring: np.ndarray
    hashes: np.ndarray


def _build_segments(words: WordBatch, hashes: np.ndarray, window: int) -> _Segments:
    anchor_words = (window + 1) // 2
    ngrams_per_window = window - anchor_words + 1
    ngrams = ngram_hashes(hashes, anchor_words)
    # Pack the position into the low bits so that the sliding minimum also gives the argmin.
    min_hashes = ngrams & ~_POSITION_MASK | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    counts = np.maximum(words.counts - window + 1, 0)
    starts = ranges(words.bounds[:-1], counts)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    anchor_positions = (min_hashes[starts] & _POSITION_MASK).view(np.int64)
    anchors = ngrams[anchor_positions].view(np.int64)

    # Only periodic text keeps one anchor for more than `ngrams_per_window` windows; split such runs at that length.
    run_starts = np.flatnonzero(run_start_mask(text_indices, anchors))
    segments_per_run = -(-np.diff(run_starts, append=len(starts)) // ngrams_per_window)
    first = np.repeat(run_starts, segments_per_run) + ngrams_per_window * ranges(
        np.zeros_like(run_starts), segments_per_run
    )
    window_counts = np.diff(first, append=len(starts))
    last = first + window_counts - 1
    content_hashes = combine_hashes(
        ngrams[pos]
        for pos in (
            starts[first],
            anchor_positions[first],
            starts[last] + ngrams_per_window - 1,
        )
    )
    short_hashes = (content_hashes % np.uint64(_HASH_RANGE)).astype(np.int32)
    return _Segments(
        text_indices[first],
        starts[first],
        window_counts,
        anchors[first],
        anchor_positions[first] != anchor_positions[last],
        short_hashes,
    )


@frees_scratch
def _find_candidate_segments(
    texts: DataFrame, window: int, shard_segments: int
) -> DataFrame:
    """Return `document`, `offset`, `words` and the shard key `route` for each segment with a non-unique anchor."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            words = WordBatch(chunk["text"])
            segments = _build_segments(words, words.hashes(), window)
            occurrences = 1 + segments.recurring
            bounds = np.searchsorted(
                segments.texts.repeat(occurrences), np.arange(len(chunk) + 1)
            )
            fields = [
                segments.anchors.repeat(occurrences),
                segments.hashes.repeat(occurrences),
            ]
            anchors = to_list_array(
                bounds, pa.StructArray.from_arrays(fields, ["anchor", "hash"])
            )
            yield pa.record_batch({"source": chunk["source"], "anchors": anchors})

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            words = WordBatch(chunk["text"])
            hashes = words.hashes()
            segments = _build_segments(words, hashes, window)
            is_shared, is_skewed = (
                np.isin(segments.anchors, chunk[name].flatten())
                for name in ("shared", "crowded")
            )
            window_starts = ranges(
                segments.starts[is_skewed], segments.windows[is_skewed]
            )
            window_keys = (
                ngram_hashes(hashes, window)[window_starts].view(np.int64)
                if len(window_starts)
                else window_starts
            )
            starts = np.concatenate((segments.starts[is_shared], window_starts))
            lengths = (
                np.concatenate(
                    (segments.windows[is_shared], np.ones_like(window_starts))
                )
                + window
                - 1
            )
            doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            yield pa.record_batch(
                {
                    "document": chunk["document"].take(doc_indices),
                    "offset": starts - words.bounds[doc_indices],
                    "route": np.concatenate((segments.anchors[is_shared], window_keys)),
                    "words": words.joined(ranges(starts, lengths), lengths).cast(
                        pa.binary()
                    ),
                }
            )

    # Shuffle anchors with a compact document key. A hash collision only causes extra segments to be searched.
    texts = texts.withColumn("source", xxhash64("document"))
    doc_anchors = stage(
        texts.mapInArrow(
            extract_anchors,
            "source bigint, anchors array<struct<anchor bigint, hash int>>",
        )
    )
    anchors = doc_anchors.select("source", inline("anchors"))
    # Duplicate segments are indexed once and do not cause skew. The minimum of n distinct hashes is about 1/n of
    # the hash range, which distinguishes many distinct segments from many duplicates without a distinct count.
    is_skewed_anchor = (count("*") > shard_segments) & (
        F.min("hash") < 8 * _HASH_RANGE / shard_segments
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("count"), is_skewed_anchor.alias("is_crowded")
    )
    repeated_anchors = stage(anchor_counts.where(col("count") > 1))
    candidates = join_salted(
        anchors.drop("hash"),
        repeated_anchors,
        "anchor",
        spread_by="source",
        counts=repeated_anchors,
    )
    candidates = candidates.groupBy("source").agg(
        collect_set(when(~col("is_crowded"), col("anchor"))).alias("shared"),
        collect_set(when(col("is_crowded"), col("anchor"))).alias("crowded"),
    )
    candidate_docs = texts.join(disable_broadcast(stage(candidates)), "source")
    return stage(
        candidate_docs.mapInArrow(
            extract_segments,
            "document binary, offset bigint, route bigint, words binary",
        )
    )


def _search_shards(segments: DataFrame, window: int, shard_segments: int) -> DataFrame:
    """Return each distinct `segment` with repeated windows, its `count`, and the repeated word range (`start`, `end`)."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_group(batches, "route", shard_segments):
            words = WordBatch(shard["words"])
            symbols = (
                words.spelled(np.arange(len(words)))
                .dictionary_encode()
                .indices.to_numpy()
            )
            index = FmIndex(
                symbols, words.bounds, doubled=shard["count"].to_numpy() > 1
            )
            # Every segment matches itself, so a repeat needs at least two occurrences.
            match_lengths = index.matching_statistics(
                symbols, words.bounds, occurrences=2
            )
            starts = np.flatnonzero(match_lengths >= window)
            bounds = np.searchsorted(starts, words.bounds)
            hit_indices = np.flatnonzero(np.diff(bounds))
            # The windows of a segment all overlap, so the repeated ones cover a single interval.
            first = starts[bounds[hit_indices]]
            last = starts[bounds[hit_indices + 1] - 1]
            hits = shard.select(["segment", "count"]).take(hit_indices)
            yield with_columns(
                hits,
                start=first - words.bounds[hit_indices],
                end=last + match_lengths[last] - words.bounds[hit_indices],
            )

    segment_counts = segments.groupBy("route", "words").count()
    shards = (
        segment_counts.repartition("route")
        .sortWithinPartitions("route")
        .withColumn("segment", fingerprint("words"))
    )
    return shards.mapInArrow(
        find_repeats, "segment binary, count bigint, start bigint, end bigint"
    )
