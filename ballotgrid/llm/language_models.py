"""Count-based language models trained on a full corpus: byte-level PPM and word unigrams."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    log10,
    map_from_entries,
    map_keys,
    max_by,
    sequence,
    shiftright,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from ballotgrid.llm.batches import WordBatch, flatten_bytes, pad_values, ranges
from ballotgrid.llm.frames import join_salted, stage
from ballotgrid.llm.scoring import LanguageModel, count_events

# This byte never occurs in valid UTF-8. It pads the context at the start of a text and marks its end.
BOUNDARY_MARKER = b"\xff"
_ALPHABET_SIZE = 256
_END_OF_TEXT_EVENT = 0


def train_ppm(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train a prediction by partial matching (PPM) model on the UTF-8 bytes of `text`, with ASCII lowercased.

    Each byte is predicted from the longest context, up to `order` bytes, in which it was observed. Backing
    off from a longer context costs an escape, whose count is the number of distinct bytes in that context
    (method C), and those bytes are excluded from the shorter context. The empty context backs off to a
    uniform distribution over the remaining bytes. A shorter context counts a byte once per longer context
    in which it was novel (update exclusion), so the result matches adaptive training in any document order.

    Null and empty texts contribute only an end marker, and duplicate rows are each counted. An empty
    corpus gives a uniform distribution over bytes. Other columns are ignored.
    """
    if not 1 <= order <= 6:
        raise ValueError("the order must be between 1 and 6")
    extract_events = partial(_extract_byte_events, order=order)
    counts_df = count_events(docs, extract_events)
    trie_df = _build_context_trie(counts_df, order)

    max_order_df = trie_df.where(col("depth") == order).select(
        "context", "total", explode("counts").alias("byte", "count")
    )
    event = (col("context") * _ALPHABET_SIZE + col("byte")).alias("event")
    observed_df = max_order_df.select(
        event, "count", log10(col("count") / col("total")).alias("log10")
    )

    def estimate_log_probs(events_df: DataFrame) -> DataFrame:
        """Look up observed events directly, backing off only for bytes unseen in their longest context."""
        joined_df = stage(events_df.join(observed_df.drop("count"), "event", "left"))
        backoff_df = _score_with_trie(
            joined_df.where("log10 IS NULL").select("event"), trie_df, order
        )
        return (
            joined_df.dropna()
            .withColumn("known", lit(True))
            .unionByName(backoff_df.withColumn("known", lit(False)))
        )

    return LanguageModel(extract_events, observed_df, estimate_log_probs)


def train_unigrams(docs: DataFrame) -> LanguageModel:
    """Train a baseline word unigram model with add-one smoothing.

    Words are split on whitespace, ASCII-lowercased and identified by 64-bit hashes. Every `text`, even if
    null or empty, ends with an end-of-text token. All unseen words share one out-of-vocabulary entry.
    Duplicate rows are each counted, and an empty corpus gives every token probability 1.
    """
    counts_df = count_events(docs, _extract_word_events)
    token_count, vocab_size = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    log_prob = log10(
        (coalesce("count", lit(0)) + 1) / (token_count + vocab_size + 1)
    ).alias("log10")

    def estimate_log_probs(events_df: DataFrame) -> DataFrame:
        return events_df.join(counts_df, "event", "left").select(
            "event", log_prob, isnotnull("count").alias("known")
        )

    return LanguageModel(
        _extract_word_events,
        counts_df.select("event", "count", log_prob),
        estimate_log_probs,
    )


def _extract_word_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch(texts, lower=True)
    events = np.insert(
        words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT_EVENT
    )
    return events, words.bounds + np.arange(len(words.bounds))


def _extract_byte_events(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and the `order` bytes before it into an integer, with the latest byte least significant."""
    data, offsets = flatten_bytes(
        pad_values(pc.ascii_lower(texts), BOUNDARY_MARKER * order, BOUNDARY_MARKER)
    )
    byte_windows = np.ndarray(
        len(data), ">i8", np.concatenate((np.zeros(7, np.uint8), data)), strides=1
    )
    is_target = np.ones(len(data), bool)
    is_target[ranges(offsets[:-1], np.full(len(texts), order))] = False
    return (byte_windows & (_ALPHABET_SIZE ** (order + 1) - 1))[
        is_target
    ], offsets - order * np.arange(len(offsets))


def _last_bytes(value: Column, num_bytes: Column) -> Column:
    return value.bitwiseAND(
        call_function("shiftleft", lit(1).cast("long"), 8 * num_bytes) - 1
    )


def _trie_node_key(context: Column, depth: Column) -> Column:
    """Return the trie node key for the last `depth` bytes of a context."""
    return _last_bytes(context, depth) * 8 + depth


def _build_context_trie(counts_df: DataFrame, order: int) -> DataFrame:
    """Return one row per context with its byte `counts`, their `total` including escapes, and the log10 `escape` weight.

    Every byte seen in a context also occurs in the next shorter one. Excluding those bytes there scales the
    remaining probabilities by a factor independent of the predicted byte, so it is precomputed into `escape`.
    """
    depth, event = col("depth"), col("event")
    exploded_df = counts_df.select(
        explode(sequence(lit(1), lit(order))).alias("depth"), event
    )
    distinct_ngrams_df = exploded_df.select(
        depth, _last_bytes(event, depth + 1).alias("event")
    ).distinct()
    lower_order_df = distinct_ngrams_df.select(
        (depth - 1).alias("depth"), _last_bytes(event, depth).alias("event")
    )
    edges_df = (
        lower_order_df.groupBy("depth", "event")
        .count()
        .unionByName(counts_df.withColumn("depth", lit(order)))
    )

    nodes_df = edges_df.groupBy(depth, shiftright(event, 8).alias("context")).agg(
        map_from_entries(collect_list(struct(event % _ALPHABET_SIZE, "count"))).alias(
            "counts"
        ),
        (F.sum("count") + count("*")).alias("total"),
    )
    nodes_df = stage(nodes_df.withColumn("node", _trie_node_key(col("context"), depth)))
    parents_df = nodes_df.select("node", "counts", "total").toDF(
        "parent", "parent_counts", "parent_total"
    )
    parent_key = when(depth > 0, _trie_node_key(col("context"), depth - 1))
    joined_df = nodes_df.withColumn("parent", parent_key).join(
        parents_df, "parent", "left"
    )

    # The root backs off to a uniform distribution in which every byte has a count of 1.
    parent_total = coalesce("parent_total", lit(_ALPHABET_SIZE))
    excluded_count = aggregate(
        map_keys("counts"),
        lit(0).cast("long"),
        lambda acc, byte: acc + coalesce(try_element_at("parent_counts", byte), lit(1)),
    )
    escape = log10(
        size("counts")
        / col("total")
        * try_divide(parent_total, parent_total - excluded_count)
    )
    return stage(
        joined_df.select(
            "node", "depth", "context", "counts", "total", escape.alias("escape")
        )
    )


def _score_with_trie(events_df: DataFrame, trie_df: DataFrame, order: int) -> DataFrame:
    depth, event = col("depth"), col("event")
    path_df = events_df.select(
        event, explode(sequence(lit(0), lit(order))).alias("depth")
    )
    path_df = path_df.withColumn("node", _trie_node_key(shiftright(event, 8), depth))
    joined_df = join_salted(
        path_df, trie_df.drop("depth", "context"), "node", spread_by="event", how="left"
    )

    prob = try_element_at("counts", event % _ALPHABET_SIZE) / col("total")
    match_depth = when(prob.isNotNull(), depth)
    escape_log_prob = coalesce(F.sum(when(prob.isNull(), col("escape"))), lit(0))
    byte_log_prob = coalesce(
        log10(max_by(prob, match_depth)), lit(-math.log10(_ALPHABET_SIZE))
    )
    return joined_df.groupBy(event).agg(
        (escape_log_prob + byte_log_prob).alias("log10")
    )
