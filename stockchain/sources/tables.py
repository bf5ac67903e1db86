"""Stored Parquet tables: replace, read with a fixed schema, keyed upsert.

Plain Parquet has no ``MERGE``.  ``upsert_partitioned`` composes one from a
join, an aggregate and a new version of the partitions that the new rows
touch (see ``versions``): readers see all of a merge or nothing of it.  It is
meant for one writer at a time; a table format with ``MERGE INTO`` is the
answer for concurrent writers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockchain.sources.versions import (is_versioned, live_folders, partition_name, partition_of, read_folders,
                                         write_version)
from stockchain.sources.workdir import exists

RANK = "_rank"


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  cluster_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the whole content of the table at ``path``.

    The rows of a partitioned table are first brought together by partition,
    so tasks write few files.  Without ``cluster_by``, ``df`` is computed once
    and adaptive execution splits large table partitions over several tasks.
    With it, these are split by ranges of ``cluster_by``, and ``df`` is
    computed a second time to find the ranges.  The new content is put in
    force at once.
    """
    if not partition_by:
        df.write.mode("overwrite").parquet(path)
    elif cluster_by:
        write_version(df.repartitionByRange(*partition_by, *cluster_by), path, partition_by)
    else:
        write_version(df.hint("rebalance", *partition_by), path, partition_by)


def estimated_size(df: DataFrame) -> int:
    """The optimizer's estimate of ``df`` in bytes, from file sizes and
    statistics only: nothing is computed."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def fits_broadcast(df: DataFrame) -> bool:
    """True when the planner would send ``df`` whole to every task of a join.
    For a kept ``df`` that was read before, its measured size counts."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return estimated_size(df) <= limit


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with a fixed schema; fails when it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no stored table at {path}")
    if is_versioned(spark, path):
        return read_folders(spark, path, schema, live_folders(spark, path))
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def keep_highest_rank(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``_rank`` struct.

    The maximum is taken partially before the shuffle on the key.
    """
    others = [c for c in rows.columns if c not in key and c != RANK]
    best = F.max(F.struct(F.col(RANK), *[F.col(c) for c in others])).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in others])


def upsert_partitioned(spark: SparkSession, path: str, new_rows: DataFrame, key: Sequence[str],
                       partition_by: Sequence[str], new_rank: Column, old_rank: Column,
                       keyed_by: Sequence[str] = (), unique: bool = False) -> None:
    """Insert or replace rows of the partitioned table at ``path`` by ``key``.

    Per key the row with the greatest rank wins among the stored row and the
    new rows, a new one over a stored one of the same rank (``new_rank`` and
    ``old_rank`` are struct expressions evaluated on the new and the stored
    rows).  A key may move to another partition:
    its old partition is rewritten without it.  Only touched partitions (one
    folder per value combination of ``partition_by``) are read and written
    again, as a new version that takes their place at once.  Applying the same
    rows twice leaves the table unchanged.

    ``keyed_by`` names the partition columns that follow from the key alone:
    stored rows of a key are looked for only where these have its values.

    ``unique`` says that the table holds each key once and that no new key is
    null.  Stored rows then need not be compared with each other, which spares
    a pass over them unless the batch replaces very many.
    """
    partition_by = list(partition_by)
    columns = [c for c in new_rows.columns if c != RANK]
    incoming = keep_highest_rank(new_rows.withColumn(RANK, new_rank), key)
    if not is_versioned(spark, path):
        replace_table(incoming.select(*columns), path, partition_by, key)
        return
    # The batch is read three times below; keep it rather than recompute it.
    incoming = incoming.persist()
    try:
        _merge_into(spark, path, incoming, columns, key, partition_by, old_rank, new_rank, keyed_by, unique)
    finally:
        incoming.unpersist()


def in_partitions(stored: DataFrame, partition_by: Sequence[str], partitions: Sequence[tuple],
                  columns: Sequence[str]) -> DataFrame:
    """Rows of ``stored`` whose partition ``columns`` have a value found in
    ``partitions`` (value combinations of ``partition_by``); other folders are not read."""
    for i, name in enumerate(partition_by):
        if name in columns:
            values = {p[i] for p in partitions}
            found = F.col(name).isin(sorted(values - {None}))
            stored = stored.where(found | F.col(name).isNull() if None in values else found)
    return stored


def _settled(old_rows: DataFrame, incoming: DataFrame, held: DataFrame, key: Sequence[str],
             place: Sequence[str]) -> DataFrame:
    """The rows that win their key, range-partitioned by ``place`` (partition
    columns, then key).

    ``held`` has the place of each stored row whose key came in again, and
    whether that row ``stays``.  A replaced row is taken out by a mark sent to
    its place, so whole rows are shuffled once: to where they are written.
    """
    def ranked(rows: DataFrame, rank: int, gone: bool = False) -> DataFrame:
        return rows.select("*", F.lit(rank).alias(RANK), F.lit(gone).alias("_gone"))

    marks = ranked(held.where(~F.col("stays")).select(*place), 1, gone=True)
    winners = incoming.join(held.where("stays").select(*key), list(key), "left_anti")
    candidates = (ranked(old_rows, 0).unionByName(marks, allowMissingColumns=True)
                  .unionByName(ranked(winners.select(*incoming.columns), 2)))
    return (keep_highest_rank(candidates.repartitionByRange(*place), place)
            .where(~F.col("_gone")).select(*incoming.columns))


def _merge_into(spark: SparkSession, path: str, incoming: DataFrame, columns: list[str], key: Sequence[str],
                partition_by: list[str], old_rank: Column, new_rank: Column, keyed_by: Sequence[str],
                unique: bool) -> None:
    schema = incoming.select(*columns).schema
    live = live_folders(spark, path)
    stored = read_folders(spark, path, schema, live)
    # Partition values are bounded by the table's partitioning (months and
    # id buckets, run dates), not by the data volume, so gathering them on
    # the driver is cheap.
    written = [tuple(r) for r in incoming.select(*partition_by).distinct().collect()]
    place = list(dict.fromkeys([*partition_by, *key]))
    held = (in_partitions(stored.withColumn("_held", old_rank), partition_by, written, keyed_by)
            .select(*place, "_held")
            .join(incoming.withColumn("_came", new_rank).select(*key, "_came"), list(key))
            .select(*place, (F.col("_held") > F.col("_came")).alias("stays"))).persist()
    try:
        touched = {partition_name(spark, partition_by, values)
                   for values in {*written, *(tuple(r) for r in held.select(*partition_by).distinct().collect())}}
        old_rows = read_folders(spark, path, schema, [f for f in live if partition_of(f) in touched])
        replaced = held.where(~F.col("stays")).select(*key)
        if unique and fits_broadcast(replaced):
            winners = incoming.select(*columns).join(held.where("stays").select(*key), list(key), "left_anti")
            merged = (old_rows.join(replaced, list(key), "left_anti").unionByName(winners)
                      .hint("rebalance", *partition_by))
        else:
            merged = _settled(old_rows, incoming.select(*columns), held, key, place)
        write_version(merged, path, partition_by, touched)
    finally:
        held.unpersist()
