"""A current copy of the source database's stock table, kept from its change messages.

The copy is one stored table in two parts.  ``deleted=false`` holds the items
that exist and is what reports read.  ``deleted=true`` remembers the position
of each item's deletion, so that an older message which arrives late revives
nothing.  Per item the message with the greatest position decides, whatever
the batches it came in, so replayed and reordered batches give the same copy.

Items are spread over hash buckets: a batch rewrites only the buckets of its
own items, and both parts change at once (see ``sources.versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockchain.plans.ingest import id_bucket, message_rank, store_bucket_count, stored_bucket_count
from stockchain.sources.tables import read_stored, upsert_partitioned
from stockchain.sources.versions import is_versioned

DEFAULT_BUCKETS = 8

STORED_MIRROR = T.StructType([
    T.StructField("item_cd", T.StringType()),
    T.StructField("current_stock", T.DoubleType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("item_bucket", T.IntegerType()),
])


def merge_changes(spark: SparkSession, path: str, changes: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge stock changes (see ``cdc.stock_changes``) into the copy at ``path``.

    A new copy spreads its items over ``buckets``; one that exists keeps its own number.
    """
    if is_versioned(spark, path):
        buckets = stored_bucket_count(spark, path)
    else:
        store_bucket_count(spark, path, buckets)
    rows = changes.withColumn("item_bucket", id_bucket(F.col("item_cd"), buckets)).select(*STORED_MIRROR.fieldNames())
    upsert_partitioned(spark, path, rows, ["item_cd"], ["deleted", "item_bucket"], message_rank(), message_rank(),
                       keyed_by=["item_bucket"])


def read_mirror(spark: SparkSession, path: str) -> DataFrame:
    """The items that exist now: ``item_cd, current_stock, kafka_ts``."""
    return read_stored(spark, path, STORED_MIRROR).where("not deleted").select("item_cd", "current_stock", "kafka_ts")
