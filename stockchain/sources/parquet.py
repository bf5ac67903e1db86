"""Input tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MOVEMENTS = "material_movements"
STOCK = "material_stock"
ENVELOPES = "cdc_envelopes"
BACKUP = "safety_stock_backup"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; columns are pruned and filters
    pushed into the scan by the optimizer."""
    return spark.read.parquet(table_path(tables_dir, name))


def movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed outbound movements: ``id, item_cd, item_desc, insert_datetime, quantity``."""
    return read_table(spark, tables_dir, MOVEMENTS).select(
        "id", "item_cd", "item_desc", "insert_datetime", "quantity")


def stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw stock rows: ``item_cd, current_stock, updated_at``."""
    return read_table(spark, tables_dir, STOCK).select("item_cd", "current_stock", "updated_at")


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-capture messages: ``kafka_partition, kafka_offset, kafka_ts, msg_key, value``."""
    return read_table(spark, tables_dir, ENVELOPES).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value")


def backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier rows of the report's dated backup table."""
    return read_table(spark, tables_dir, BACKUP)
