"""Inputs and small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.sources.parquet import read_table
from stockchain.sources.workdir import new_run_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again: cuts the lineage, so
    that a lost executor costs a read and not a second computation."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column, parts: int) -> Column:
    """True for the fixed share ``1 / parts`` of the ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 0, F.lit(False))
