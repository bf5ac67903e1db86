"""Relational sources and sinks over JDBC.

Thin, typed entry points around Spark's JDBC reader and writer for the stock
snapshot and the report tables.  Connection details (URL, user, password,
driver class) are always arguments; nothing is read from files or the
environment.  The JDBC driver of the database must be on the class path.
Write errors are never swallowed: they fail the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAVE_MODES = ("overwrite", "append", "ignore", "error")


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               num_partitions: int | None = None) -> DataFrame:
    """Every row of ``table``; ``num_partitions`` caps the read parallelism."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if num_partitions:
        reader = reader.option("numPartitions", num_partitions)
    return reader.load()


def read_partitioned(spark: SparkSession, url: str, table: str, predicates: Sequence[str],
                     properties: Mapping[str, str]) -> DataFrame:
    """Read ``table`` in parallel, one partition per ``WHERE`` predicate.

    The predicates must together select every row exactly once (remember
    rows whose column is null: add an ``IS NULL`` predicate).
    """
    if not predicates:
        raise ValueError("give at least one predicate")
    return spark.read.jdbc(url, table, predicates=list(predicates), properties=dict(properties))


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str]) -> DataFrame:
    """Rows of a query run inside the source database."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


def stock_rows(raw: DataFrame) -> DataFrame:
    """A relational stock table typed as the model reads it:
    ``item_cd`` text, ``current_stock`` double, ``updated_at`` timestamp.
    Nothing is filtered, trimmed or de-duplicated here."""
    return raw.select(F.col("item_cd").cast("string").alias("item_cd"),
                      F.col("current_stock").try_cast("double").alias("current_stock"),
                      F.col("updated_at").try_cast("timestamp_ntz").alias("updated_at"))


def write_table(df: DataFrame, url: str, table: str, mode: str, properties: Mapping[str, str],
                num_partitions: int | None = None, column_types: str | None = None) -> None:
    """Write ``df`` to ``table`` in one of ``SAVE_MODES``.

    ``num_partitions`` caps the number of concurrent connections;
    ``column_types`` (``"item_cd VARCHAR(64)"``) sets column types when the
    table is created.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}, not {mode!r}")
    if num_partitions:
        df = df.coalesce(num_partitions)
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).options(**properties)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
