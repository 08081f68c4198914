"""Count language model events over a corpus and sum their log probabilities per document.

An event is the unit a model predicts, such as a word or a byte in its context, encoded as a 64-bit key.
A fixed number of the most frequent events are sent to every task and summed map-side. Only rare events
are joined to the model, so the model can be of any size. Texts are never shuffled.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
)

from ballotgrid.functions.columns import record
from ballotgrid.llm.batches import (
    to_list_array,
    run_start_mask,
    rebatch_by_text_size,
    with_columns,
)
from ballotgrid.llm.expressions import text_or_empty
from ballotgrid.llm.frames import PassthroughColumns, extend_schema, join_salted, stage
from ballotgrid.workspace import frees_scratch

# Returns the concatenated events of all texts and the offsets delimiting each text. Every text has at least one event.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# A task merges its buffered counts when they exceed this size, and flushes them if more than half this many remain.
HELD_COUNTS = 1 << 21


class LanguageModel(NamedTuple):
    """An event extractor and the probabilities of its events.

    `seen` has `event`, `count` and `log10` for the events in the training texts. `estimate` maps a
    DataFrame of distinct `event`s, seen or unseen, to `event`, `log10` and a `known` flag.
    """

    events: EventExtractor
    seen: DataFrame
    estimate: Callable[[DataFrame], DataFrame]


def count_events(docs: DataFrame, events: EventExtractor) -> DataFrame:
    """Return a materialized DataFrame with the `count` of each `event` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in rebatch_by_text_size(batches):
            keys, counts = np.unique(events(chunk["text"])[0], return_counts=True)
            buffer.append(pa.record_batch({"event": keys, "count": counts}))
            if sum(map(len, buffer)) > HELD_COUNTS:
                buffer = [_merge_event_counts(buffer)]
                if len(buffer[0]) > HELD_COUNTS // 2:
                    yield buffer.pop()
        if buffer:
            yield _merge_event_counts(buffer)

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "event bigint, count bigint"
    )
    return stage(partial_counts.groupBy("event").agg(F.sum("count").alias("count")))


def _merge_event_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    keys, counts = (
        np.concatenate([batch[name].to_numpy() for batch in batches])
        for name in ("event", "count")
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(run_start_mask(keys))
    return pa.record_batch(
        {
            "event": keys[group_starts],
            "count": np.add.reduceat(counts[order], group_starts),
        }
    )


@frees_scratch
def score_documents(
    docs: DataFrame, models: Mapping[str, LanguageModel], common_events: int = 500_000
) -> DataFrame:
    """Replace `text` with one struct column per model, named after it: `n_events`, `n_known` and `log10` probability.

    Up to `common_events` events per model, at 16 bytes each, are sent to the tasks; this does not affect the
    results. Null and empty texts have a single end-of-text event, and long texts are not truncated. Rows are
    scored independently, so duplicate rows get the same result and other columns may be null. Empty input
    produces empty output.
    """
    lookups = {}
    for position, model in enumerate(models.values()):
        top_events = (
            _get_most_frequent_events(model.seen, common_events)
            .select("event", "log10")
            .toArrow()
        )
        lookups[f"score_{position}"] = (
            model.events,
            top_events["event"].to_numpy(),
            np.append(top_events["log10"].to_numpy(), 0),
        )

    def score_common_events(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        event_indexes = {name: pd.Index(keys) for name, (_, keys, _) in lookups.items()}
        for chunk in rebatch_by_text_size(batches):
            scores = {}
            for name, (extract_events, _, log10) in lookups.items():
                keys, bounds = extract_events(chunk["text"])
                lookup_indices = event_indexes[name].get_indexer(keys)
                rare_positions = np.flatnonzero(lookup_indices < 0)
                rare_keys = to_list_array(
                    np.searchsorted(rare_positions, bounds), keys[rare_positions]
                )
                fields = [
                    np.diff(bounds),
                    np.add.reduceat(log10[lookup_indices], bounds[:-1]),
                    rare_keys,
                ]
                scores[name] = pa.StructArray.from_arrays(
                    fields, ["n_events", "log10", "rare"]
                )
            yield with_columns(chunk.drop_columns("text"), **scores)

    passthrough = PassthroughColumns(docs, "text")
    texts = passthrough.rows.withColumn("text", text_or_empty())
    score_schema = ", ".join(
        f"{name} struct<n_events bigint, log10 double, rare array<bigint>>"
        for name in lookups
    )
    partial_scores = texts.mapInArrow(
        score_common_events, extend_schema(texts.drop("text"), score_schema)
    )
    scored_df = partial_scores = stage(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    for name, model in zip(lookups, models.values()):
        common_score = col(name)
        total_score = {
            "n_events": common_score["n_events"],
            "n_known": common_score["n_events"] - coalesce("unknown", lit(0)),
            "log10": common_score["log10"] + coalesce("log10", lit(0)),
        }
        rare_scores = _sum_rare_event_scores(
            partial_scores.select("row", explode(common_score["rare"]).alias("event")),
            model,
        )
        scored_df = (
            scored_df.join(rare_scores, "row", "left")
            .withColumn(name, record(total_score))
            .drop("unknown", "log10")
        )
    result_df = scored_df.withColumns(
        {
            "text": lit(None),
            **{model_name: col(name) for name, model_name in zip(lookups, models)},
        }
    )
    return passthrough.restore(result_df, *models).drop("text")


def _get_most_frequent_events(event_counts: DataFrame, limit: int) -> DataFrame:
    """Return the events above the lowest count threshold that keeps at most `limit` of them."""
    histogram = (
        event_counts.groupBy("count")
        .agg(count("*").alias("events"))
        .orderBy(desc("count"))
        .limit(limit + 1)
    )
    counts, n_events = (column.to_numpy() for column in histogram.toArrow().columns)
    excluded_counts = counts[np.cumsum(n_events) > limit]
    return event_counts.where(col("count") > int(excluded_counts.max(initial=0)))


@frees_scratch
def _sum_rare_event_scores(events: DataFrame, model: LanguageModel) -> DataFrame:
    counts = stage(events.groupBy("event").count())
    scored_events = join_salted(
        events,
        model.estimate(counts.select("event")),
        "event",
        spread_by="row",
        counts=counts,
    )
    aggregations = F.sum("log10").alias("log10"), count_if(~col("known")).alias(
        "unknown"
    )
    return stage(scored_events.groupBy("row").agg(*aggregations))
