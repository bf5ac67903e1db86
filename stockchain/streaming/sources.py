"""Streaming sources of change-capture messages.

Both sources give the same columns: ``kafka_partition, kafka_offset,
kafka_ts, msg_key, value``.  A new query starts at the earliest or the
latest message; a query restarted from its checkpoint always continues from
the saved position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.schemas import ENVELOPES
from stockchain.sources.workdir import exists

EARLIEST = "earliest"
LATEST = "latest"


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = LATEST,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic``; ``starting`` applies only without a checkpoint.

    Needs the Spark Kafka connector on the class path.  Extra ``options``
    (security settings, ``failOnDataLoss``, ``maxOffsetsPerTrigger``...) are
    passed through.
    """
    if starting not in (EARLIEST, LATEST):
        raise ValueError(f"starting must be {EARLIEST!r} or {LATEST!r}")
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting)
           .options(**(options or {}))
           .load())
    return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def _start_position(spark: SparkSession, folder: str, pattern: str, checkpoint: str, starting: str) -> list[str]:
    """Files that a query leaves out since they were there before it first started.

    They are noted beside the checkpoint at the first start.  Once the query
    has saved progress, that note holds and ``starting`` no longer counts.
    """
    note = f"{checkpoint.rstrip('/')}_start"
    if not exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        present = spark.createDataFrame([], "path string")
        if starting == LATEST:
            present = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
                       .select("path"))
        elif not exists(spark, note):
            return []
        present.write.mode("overwrite").parquet(note)
    if not exists(spark, note):
        return []
    return [r.path for r in spark.read.schema("path string").parquet(note).collect()]


def file_messages(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None, starting: str = EARLIEST,
                  checkpoint: str | None = None) -> DataFrame:
    """Messages landed as Parquet files in ``folder`` (names matching ``pattern``).

    Each file is read once; the checkpoint records which files were done.
    With ``starting="latest"`` a new query leaves out the files that are
    already there; it needs the ``checkpoint`` folder of the query, beside
    which their names are kept, so that a restart leaves out the same ones.
    Give the same ``checkpoint`` again after a stop.  The names are part of
    the scan's filter, which skips the files without opening them.
    """
    if starting not in (EARLIEST, LATEST):
        raise ValueError(f"starting must be {EARLIEST!r} or {LATEST!r}")
    if starting == LATEST and not checkpoint:
        raise ValueError("starting='latest' needs the query's checkpoint folder")
    reader = spark.readStream.schema(ENVELOPES).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    messages = reader.parquet(folder)
    passed = _start_position(spark, folder, pattern, checkpoint, starting) if checkpoint else []
    if passed:
        messages = messages.where(~F.col("_metadata.file_path").isin(passed))
    return messages.select(*ENVELOPES.fieldNames())
