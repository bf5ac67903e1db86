"""Destinations of routed messages: one topic per source table.

A sink receives each micro-batch with its batch id.  The file sink stores
every topic in its own folder and rewrites only the folders of the batch it
is given, so a batch replayed after a failure replaces its own output rather
than adding to it.  The Kafka sink writes each row to the topic it names;
Kafka itself delivers at least once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROUTED = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

REJECTED = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def write_batch_partitions(rows: DataFrame, path: str, batch_id: int, partition_by: list[str]) -> None:
    """Write one micro-batch under ``batch_id``, replacing only that batch's folders."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


class FileTopicSink:
    """Routed messages stored under ``path``, one folder per topic."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """``rows`` holds ``kafka_partition, kafka_offset, msg_key, topic, value``."""
        write_batch_partitions(rows.select("kafka_partition", "kafka_offset", "msg_key", "value", "topic"),
                               self.path, batch_id, ["topic"])

    def read(self, spark: SparkSession) -> DataFrame:
        """Everything written so far: ``kafka_partition, kafka_offset, topic, msg_key, value``."""
        return (spark.read.schema(ROUTED).parquet(self.path)
                .select("kafka_partition", "kafka_offset", "topic", "msg_key", "value"))


class KafkaTopicSink:
    """Routed messages sent to Kafka, each to the topic in its ``topic`` column.

    Needs the Spark Kafka connector on the class path.
    """

    def __init__(self, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
        self.bootstrap_servers = bootstrap_servers
        self.options = dict(options or {})

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.select("topic", F.col("msg_key").alias("key"), "value")
         .write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers)
         .options(**self.options)
         .save())


def write_rejects(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rejected messages of one batch with their reasons."""
    write_batch_partitions(rows.select("kafka_partition", "kafka_offset", "reason", "value"), path, batch_id, [])


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejected messages: ``kafka_partition, kafka_offset, reason, value``."""
    return spark.read.schema(REJECTED).parquet(path).select("kafka_partition", "kafka_offset", "reason", "value")
