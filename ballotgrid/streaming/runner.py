"""Helper for starting `foreachBatch` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ballotgrid.workspace import scratch_scope

FOLDER = "streams"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers at an interval such as `30 seconds` or, without one, stops after the available input.

    The last batch may be replayed after a restart, so `batch_handler` must be idempotent.
    The RocksDB state store is used regardless of the session config, because state grows unbounded without a watermark
    and would exhaust the heap.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    conf = stream_df.sparkSession.conf
    original_provider = conf.get(_STATE_STORE_PROVIDER_KEY)
    # A query copies the session config on start, so the provider can be restored right afterwards.
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
    finally:
        conf.set(_STATE_STORE_PROVIDER_KEY, original_provider)
