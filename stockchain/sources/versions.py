"""Partitioned Parquet tables whose changes appear all at once.

A table folder holds its data in ``version=<name>/<partition>/`` folders, which
are written once and never changed, and in ``_versions`` one small numbered
file per change that lists the partition folders in force.  Writing that file
is the last step of a change, so a reader sees the table before the change or
after it, also when the writer stopped half-way, and a query that began before
the change still finds its files.

There may be many readers but one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockchain.sources.workdir import escape_partition_value, exists, list_partition_folders

NOTES = "_versions"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _notes(spark: SparkSession, path: str):
    """The table's folder of change notes, with its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, NOTES)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbers(spark: SparkSession, path: str) -> list[int]:
    folder, files = _notes(spark, path)
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(name) for name in names if name.isdigit())


def is_versioned(spark: SparkSession, path: str) -> bool:
    """True when a whole version of the table was ever put in force."""
    return bool(_numbers(spark, path))


def live_folders(spark: SparkSession, path: str) -> list[str]:
    """Partition folders in force, relative to ``path``."""
    numbers = _numbers(spark, path)
    if not numbers:
        raise FileNotFoundError(f"no versions of a table at {path}")
    folder, files = _notes(spark, path)
    jvm = spark.sparkContext._jvm
    note = files.open(jvm.org.apache.hadoop.fs.Path(folder, f"{numbers[-1]:010d}"))
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(note, "UTF-8").splitlines()
    finally:
        note.close()


def _put_in_force(spark: SparkSession, path: str, folders: Iterable[str]) -> None:
    """Note the partition folders that make up the table from now on."""
    folder, files = _notes(spark, path)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    number = max(_numbers(spark, path), default=0) + 1
    draft, final = hpath(folder, f".draft-{uuid.uuid4().hex}"), hpath(folder, f"{number:010d}")
    out = files.create(draft)
    out.write(bytearray("\n".join(sorted(folders)), "utf-8"))
    out.close()
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another writer changed the table at {path}")


def partition_name(spark: SparkSession, partition_by: Sequence[str], values: Sequence) -> str:
    """Folder of a combination of partition values below a version."""
    texts = [NULL_PARTITION if v is None or v == "" else
             escape_partition_value(spark, str(v).lower() if isinstance(v, bool) else str(v)) for v in values]
    return "/".join(f"{c}={t}" for c, t in zip(partition_by, texts))


def partition_of(folder: str) -> str:
    """The partition's own part of a live folder."""
    return folder.partition("/")[2]


def write_version(rows: DataFrame, path: str, partition_by: Sequence[str],
                  replaced: Iterable[str] | None = None) -> None:
    """Write ``rows`` as a new version and put it in force.

    Each task writes a file for every table partition it holds rows of, so
    ``rows`` should come range-partitioned on ``partition_by``.

    ``replaced`` names the partitions that the rows stand for: all others stay
    as they are, and one without rows goes.  By default the whole table is
    replaced.
    """
    spark = rows.sparkSession
    kept = []
    if replaced is not None:
        gone = set(replaced)
        kept = [f for f in live_folders(spark, path) if partition_of(f) not in gone]
    version = f"version={uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(f"{path}/{version}")
    written = list_partition_folders(spark, f"{path}/{version}", partition_by)
    _put_in_force(spark, path, kept + [f"{version}/{f}" for f in written])


def read_folders(spark: SparkSession, path: str, schema: T.StructType, folders: Sequence[str]) -> DataFrame:
    """Rows of some of the table's partition folders, without their version."""
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{f}" for f in folders])
            .select(*schema.fieldNames()))


def outdated_folders(spark: SparkSession, path: str) -> list[str]:
    """Partition folders that are no longer in force.

    Nothing here deletes them, since queries may still read them.  Delete them
    when no query that began before the last change is running.
    """
    live = set(live_folders(spark, path))
    depth = max((f.count("/") for f in live), default=0)
    columns = [part.partition("=")[0] for part in next(iter(live), "").split("/")] if depth else []
    found = list_partition_folders(spark, path, columns) if columns else []
    return sorted(f"{path}/{f}" for f in found if f not in live)
