"""Long-running change-capture queries: routing, movement ingest and a raw copy.

Every query is stateless across messages and has no watermark: a late
movement is stored under its own month, never dropped.  Progress is saved
in the checkpoint folder with each completed micro-batch; a query restarted
with the same checkpoint continues from the saved position.  Writes are
idempotent per batch (routing and rejects replace their batch's output, the
history upsert keeps the latest message per id), so a batch replayed after a
failure does not repeat anything.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockchain.operators import cdc
from stockchain.plans import ingest, stock_mirror
from stockchain.streaming.sinks import write_rejects

DEFAULT_INTERVAL = "4 seconds"


def _trigger(writer: DataStreamWriter, interval: str, available_now: bool) -> DataStreamWriter:
    """Micro-batches every ``interval``, or, with ``available_now``, process
    what is available in as many batches as the source limits allow, then stop."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_cdc_router(messages: DataFrame, sink, rejects_path: str, checkpoint: str,
                     prefix: str = cdc.DEFAULT_PREFIX, interval: str = DEFAULT_INTERVAL,
                     available_now: bool = False) -> StreamingQuery:
    """Fan inserted rows out to one topic per source table.

    ``sink`` is a topic sink (``FileTopicSink`` or ``KafkaTopicSink``).
    Messages that cannot be routed go to ``rejects_path`` with a reason;
    other operation types and empty payloads are dropped.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        routed = cdc.route_messages(batch, prefix).persist()
        try:
            sink.write(routed.where(F.col("topic").isNotNull()), batch_id)
            write_rejects(routed.where(F.col("reason").isNotNull()), rejects_path, batch_id)
        finally:
            routed.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval, available_now).start()


def start_movement_ingest(messages: DataFrame, history_path: str, rejects_path: str, checkpoint: str,
                          prefix: str = cdc.DEFAULT_PREFIX, interval: str = DEFAULT_INTERVAL,
                          available_now: bool = False, buckets: int | None = None) -> StreamingQuery:
    """Upsert each micro-batch of movement messages into the history by id.

    The history is stored partitioned by month (see ``ingest``); rejected
    messages are kept with their reasons at ``rejects_path``.  A history that
    does not exist yet gets ``buckets`` id buckets per month; choose them for
    the size it will reach, since the first batch says little about it.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            ingest.merge_message_batch(spark, batch, history_path, rejects_path, prefix, buckets)
        finally:
            batch.unpersist()

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval, available_now).start()


def start_stock_mirror(messages: DataFrame, mirror_path: str, checkpoint: str, interval: str = DEFAULT_INTERVAL,
                       available_now: bool = False, buckets: int = stock_mirror.DEFAULT_BUCKETS) -> StreamingQuery:
    """Keep a copy of the source database's stock table up to date at
    ``mirror_path`` (see ``plans.stock_mirror``)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stock_mirror.merge_changes(batch.sparkSession, mirror_path, cdc.stock_changes(batch), buckets)

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval, available_now).start()


def start_message_copy(messages: DataFrame, path: str, checkpoint: str, interval: str = DEFAULT_INTERVAL,
                       available_now: bool = False) -> StreamingQuery:
    """Copy the messages unchanged into Parquet at ``path``; the file sink
    commits each batch exactly once."""
    writer = messages.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, interval, available_now).start(path)


def wait_for_batches(query: StreamingQuery, batches: int = 1, timeout_s: float = 300.0) -> None:
    """Block until ``query`` has completed at least ``batches`` micro-batches."""
    deadline = time.monotonic() + timeout_s
    while len(query.recentProgress) < batches:
        if query.exception() is not None:
            raise query.exception()
        if not query.isActive:
            return
        if time.monotonic() > deadline:
            raise TimeoutError(f"query {query.name or query.id} completed no batch in {timeout_s} s")
        time.sleep(0.2)
