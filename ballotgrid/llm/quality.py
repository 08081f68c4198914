"""Document quality filtering based on text statistics and rules learned from labels. Uses column expressions only."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    btrim,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from ballotgrid.functions.columns import evaluate_once, record
from ballotgrid.llm.decision_list import DecisionList, learn_decision_list
from ballotgrid.llm.expressions import (
    NON_WHITESPACE_WORD_PATTERN,
    index_range,
    let,
    find_matches,
    text_or_empty,
)
from ballotgrid.llm.frames import PassthroughColumns

# Regex character classes to count, without the enclosing brackets.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_exclamations": "!?",
    "n_digits": "0-9",
}
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)

_REPEAT_WINDOW = 3
_LOW_32_BITS_MASK = (1 << 32) - 1


def evaluate_quality(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the `STATISTIC_COLUMNS` for each `text`, plus `base_failed`, `kept` and the matching learned `rule`, if any.

    A document fails the base checks if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    of its words are in repeated trigrams. `rules` classifies the remaining documents. All statistics are 0 for
    null and empty texts, and long texts are not truncated. Rows are evaluated independently, so duplicate rows
    get the same result and other columns may be null. Empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, "text")
    n_words = col("n_words")
    features = quality_features()
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & rules.verdict(features),
        "rule": rules.reason(features),
    }
    return passthrough.restore(
        _with_statistics(passthrough.rows).withColumns(result_cols),
        *STATISTIC_COLUMNS,
        *result_cols,
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DecisionList:
    """Train a decision list for quality filtering from `labels` (`doc_id`, `quality` 0 or 1).

    Samples at most `max_examples` labelled documents, taking those with the lowest id hashes. Null ids and
    labels are ignored. Multiple labels for a document are resolved by majority vote, with ties counted as
    good. With no training examples, the decision list is empty and keeps every document.
    """
    is_good = (avg(col("quality").cast("int")) >= 0.5).alias("good")
    majority_labels = (
        labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(is_good)
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        majority_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )

    features = quality_features()
    stats_df = _with_statistics(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    examples = stats_df.select(
        "doc_id", "good", *(value.alias(name) for name, value in features.items())
    )
    rows = (
        examples.distinct().orderBy(*sort_keys, *features).limit(max_examples).collect()
    )
    feature_arrays = {
        name: np.array([row[name] for row in rows], float) for name in features
    }
    return learn_decision_list(
        feature_arrays, np.array([row.good for row in rows], bool)
    )


def quality_features() -> dict[str, Column]:
    """Return the features available to rules, derived from `STATISTIC_COLUMNS`. A ratio with a zero denominator is 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "words": col("n_words"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
    }


def _with_statistics(docs: DataFrame) -> DataFrame:
    text = text_or_empty()

    def compute_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        counts |= {
            name: regexp_count(text, lit(f"[{chars}]"))
            for name, chars in _CHARACTER_CLASSES.items()
        }
        return record({name: value.cast("long") for name, value in counts.items()})

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    counts = let(
        find_matches(text, NON_WHITESPACE_WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: compute_stats(words, lines)),
    )
    return docs.withColumn("counts", evaluate_once(counts)).select(
        *docs.columns, "counts.*"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into a long, with its hash in the high bits and its position in the low bits.
    Sorting these finds the candidate duplicates, so only the candidates need to be sorted by their text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return record({"words": concat_ws(" ", *ngram_at(start)), "start": start})

    packed_ngrams = transform(
        index_range(size(words) - _REPEAT_WINDOW + 1),
        lambda start: shiftleft(xxhash64(*ngram_at(start)), 32) + start,
    )
    candidates = transform(
        _find_duplicates_by_key(packed_ngrams, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    starts = _find_duplicates_by_key(candidates, lambda candidate: candidate["words"])[
        "start"
    ]
    return size(
        array_distinct(
            flatten(
                transform(starts, lambda pos: sequence(pos, pos + _REPEAT_WINDOW - 1))
            )
        )
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements with a duplicate key. The key must be the elements' primary sort key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), filter_adjacent_duplicates)
