"""The movement history fed by change-capture messages.

The history holds one row per movement ``id`` and is stored partitioned by
month and, inside each month, by a hash bucket of ``id``: a batch of late or
re-sent movements then rewrites only the buckets it touches in each month,
not whole months.  A message batch is routed, decoded and upserted by ``id``: per id
the message with the greatest ``(kafka_ts, kafka_partition, kafka_offset)``
wins over earlier messages and over rows loaded from the source table
(which carry no position), so replaying a batch, or applying batches out of
order, converges to the same table.  A re-sent id that changes month leaves
its old month.  Late movements land in their own month: there is no
watermark, so nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockchain.functions.timeparse import month_text
from stockchain.operators import cdc
from stockchain.operators.history import quarantined_movements, valid_movements
from stockchain.sources.tables import (RANK, estimated_size, keep_highest_rank, read_stored, replace_table,
                                       upsert_partitioned)
from stockchain.sources.workdir import exists

STORED_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("item_cd", T.StringType()),
    T.StructField("item_desc", T.StringType()),
    T.StructField("insert_datetime", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("id_bucket", T.IntegerType()),
])

HISTORY_PARTITIONS = ["month", "id_bucket"]

# Sizing of the id buckets: about this many bytes per month and bucket, for
# a history spanning about this many months, and at most this many buckets.
BUCKET_TARGET_BYTES = 1 << 30
BUCKET_MONTHS = 67
MAX_BUCKETS = 256

STORED_REJECTS = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

HISTORY_COLUMNS = ["id", "item_cd", "item_desc", "insert_datetime", "insert_month", "quantity"]


def message_rank() -> Column:
    """Order of versions of one id: rows without a message position rank lowest."""
    return F.struct(F.col("kafka_ts").isNotNull().alias("from_message"), F.col("kafka_ts"),
                    F.col("kafka_partition"), F.col("kafka_offset"))


def id_bucket(id_col: Column, buckets: int) -> Column:
    """The hash bucket of a movement id inside its month."""
    return F.pmod(F.xxhash64(id_col), F.lit(buckets)).cast("int")


def bucket_count(estimated_bytes: int) -> int:
    """Id buckets per month for a history of about ``estimated_bytes``: a
    power of two giving about ``BUCKET_TARGET_BYTES`` per month and bucket."""
    wanted = max(1, -(-estimated_bytes // (BUCKET_MONTHS * BUCKET_TARGET_BYTES)))
    buckets = 1
    while buckets < min(wanted, MAX_BUCKETS):
        buckets *= 2
    return buckets


def _layout_path(path: str) -> str:
    return f"{path.rstrip('/')}_layout"


def store_bucket_count(spark: SparkSession, path: str, buckets: int) -> None:
    """Note the bucket count beside the history.  It is written before the
    history, so that a history never lacks it."""
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(_layout_path(path))


def stored_bucket_count(spark: SparkSession, path: str) -> int:
    """The number of id buckets per month of a stored history."""
    return spark.read.schema("buckets int").parquet(_layout_path(path)).first()[0]


def history_from_movements(movements: DataFrame) -> DataFrame:
    """Valid landed movements (all months, one per id) as history rows
    (the stored columns without ``id_bucket``)."""
    rows = valid_movements(movements).dropDuplicates(["id"])
    return rows.select("id", "item_cd", "item_desc", "insert_datetime", "quantity",
                       F.lit(None).cast("timestamp").alias("kafka_ts"),
                       F.lit(None).cast("int").alias("kafka_partition"),
                       F.lit(None).cast("long").alias("kafka_offset"), "month")


def history_from_messages(decoded: DataFrame) -> DataFrame:
    """Valid decoded movement messages (see ``cdc.decode_movements``) as history rows."""
    return (decoded.where(F.col("reason").isNull())
            .select("id", "item_cd", "item_desc", "insert_datetime", "quantity",
                    "kafka_ts", "kafka_partition", "kafka_offset", "month"))


def _with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("id_bucket", id_bucket(F.col("id"), buckets)).select(*STORED_HISTORY.fieldNames())


def upsert_history(spark: SparkSession, path: str, rows: DataFrame, buckets: int | None = None) -> None:
    """Upsert history rows by ``id`` into the partitioned history at ``path``.

    An id always has the same bucket, so only the buckets of the new ids are
    searched for stored rows.  New rows go to the bucket layout the stored
    table already has; an empty history gets ``buckets`` per month, or as
    many as fit the size of ``rows``.
    """
    if exists(spark, path):
        buckets = stored_bucket_count(spark, path)
    else:
        buckets = buckets or bucket_count(estimated_size(rows))
        store_bucket_count(spark, path, buckets)
    upsert_partitioned(spark, path, _with_bucket(rows, buckets), ["id"], HISTORY_PARTITIONS,
                       message_rank(), message_rank(), keyed_by=["id_bucket"], unique=True)


def store_history(spark: SparkSession, path: str, rows: DataFrame, buckets: int | None = None) -> None:
    """Replace the history at ``path`` with ``rows`` (one per id), partitioned
    by month and id bucket.  The bucket count follows the optimizer's size
    estimate of ``rows`` unless given: one bucket per month for a small
    history, more as it grows, so a batch of late movements rewrites a
    bounded slice of each month it touches."""
    count = buckets or bucket_count(estimated_size(rows))
    store_bucket_count(spark, path, count)
    replace_table(_with_bucket(rows, count), path, HISTORY_PARTITIONS)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: ``id, item_cd, item_desc, insert_datetime,
    insert_month, quantity`` plus ``month`` (a date)."""
    stored = read_stored(spark, path, STORED_HISTORY)
    return stored.select(*[c for c in HISTORY_COLUMNS if c != "insert_month"], "month").withColumn(
        "insert_month", month_text(F.col("month"))).select(*HISTORY_COLUMNS, "month")


def store_rejects(spark: SparkSession, path: str, rejects: DataFrame) -> None:
    """Keep rejected messages with their reason, once per message position.

    New ones are appended.  To find those of a replayed batch, only stored
    positions between the lowest and the highest new offset are read.
    """
    place = ["kafka_partition", "kafka_offset"]
    new = keep_highest_rank(rejects.select(*STORED_REJECTS.fieldNames(), F.struct(F.lit(1)).alias(RANK)), place)
    if exists(spark, path):
        low, high = rejects.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
        offset = F.col("kafka_offset")
        known = (read_stored(spark, path, STORED_REJECTS).where(offset.isNull() | offset.between(low, high))
                 .select(*[F.col(c).alias(f"known_{c}") for c in place]))
        new = new.join(known, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in place], "left_anti")
    new.write.mode("append").partitionBy("reason").parquet(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejected messages: ``kafka_partition, kafka_offset, reason, value``."""
    return read_stored(spark, path, STORED_REJECTS).select("kafka_partition", "kafka_offset", "reason", "value")


def route_and_decode(envelopes: DataFrame, prefix: str = cdc.DEFAULT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """The messages with their routing decision, and the decoded movements among
    them; both have a ``reason`` for what they reject."""
    routed = cdc.route_messages(envelopes, prefix)
    return routed, cdc.decode_movements(routed.where(F.col("reason").isNull()), prefix)


def merge_message_batch(spark: SparkSession, envelopes: DataFrame, history_path: str, rejects_path: str,
                        prefix: str = cdc.DEFAULT_PREFIX, buckets: int | None = None) -> None:
    """Route, decode and upsert one batch of messages into the history;
    messages that fail either step are kept with their reasons at
    ``rejects_path``.  Each message is read and parsed once.  ``buckets``
    is the number of id buckets per month of a history that does not exist yet."""
    routed, decoded = route_and_decode(envelopes, prefix)
    # Only rejected messages are kept with their text.
    decoded = (decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
               .drop("msg_key", "topic", "insert_month"))
    # In this order, so that decoding reads the kept routing decisions.
    routed.persist()
    decoded.persist()
    try:
        rejects = [step.where(F.col("reason").isNotNull()).select(*STORED_REJECTS.fieldNames())
                   for step in (routed, decoded)]
        store_rejects(spark, rejects_path, rejects[0].unionByName(rejects[1]))
        upsert_history(spark, history_path, history_from_messages(decoded), buckets)
    finally:
        decoded.unpersist()
        routed.unpersist()


QUARANTINE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("item_cd", T.StringType()),
    T.StructField("item_desc", T.StringType()),
    T.StructField("insert_datetime", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])


def load_landed_movements(spark: SparkSession, movements: DataFrame, history_path: str,
                          quarantine_path: str) -> DataFrame:
    """Load landed movements: valid rows become the history (partitioned by
    month, one row per id), rejected rows go to the quarantine table with
    their reason.  Returns the number of quarantined rows per reason, read
    from the written quarantine.

    The two writes shuffle disjoint sets of rows, so the landed table is
    shuffled once in total.
    """
    store_history(spark, history_path, history_from_movements(movements))
    store_quarantine(movements, quarantine_path)
    return read_quarantine(spark, quarantine_path).groupBy("reason").count()


def store_quarantine(movements: DataFrame, path: str) -> None:
    """Replace the quarantine table with the rejected rows of ``movements``, one per id, with their reason."""
    replace_table(quarantined_movements(movements).select(*QUARANTINE.fieldNames()), path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, QUARANTINE)
