"""Exactly-once updates of stored tables from a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.storage.scratch import scratch_scope
from ledgerloom.storage.versions import Version


def start_updates(
    stream_df: DataFrame,
    path: str,
    update_fn: Callable[[DataFrame, Version], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the tables under `path` with `update_fn`, one commit per batch.

    Each commit records the batch ID, so a micro-batch that Spark replays after a failure is not
    applied twice. With a `trigger_interval`, such as '5 minutes', the query keeps running;
    without one, it processes the available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Version(batch_df.sparkSession, path)
        if store.batch_id is not None and batch_id <= store.batch_id:
            # Stateful operators upstream only save their state if the batch is computed.
            batch_df.write.save(format="noop", mode="append")
            return
        with scratch_scope(batch_df.sparkSession):
            update_fn(batch_df, store)
        store.commit(batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{path}/_checkpoint")
