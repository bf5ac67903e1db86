"""Publishing the coverage report: the serving table and the dated backup.

The report is computed once: it is written to the serving table, and the
backup upsert and the console preview both read that written table back, so
no part of the plan runs twice and a lost executor costs a re-read of the
written table rather than a recomputation of the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.schemas import BACKUP, BACKUP_COLUMNS, REPORT
from stockchain.sources.tables import read_stored, replace_table, upsert_partitioned

BACKUP_KEY = ["item_cd", "insert_date"]


def upsert_backup(spark: SparkSession, backup_path: str, rows: DataFrame) -> None:
    """Insert or replace report rows in the backup keyed by item and run date.

    The backup is stored partitioned by ``insert_date``; only the run dates
    of the new rows are rewritten.  New rows win over stored rows of the
    same key.
    """
    upsert_partitioned(spark, backup_path, rows.select(*BACKUP_COLUMNS), BACKUP_KEY, ["insert_date"],
                       F.struct(F.lit(1)), F.struct(F.lit(0)))


def read_backup(spark: SparkSession, backup_path: str) -> DataFrame:
    return read_stored(spark, backup_path, BACKUP)


def publish_report(spark: SparkSession, report: DataFrame, serving_path: str, backup_path: str,
                   preview_rows: int = 20) -> DataFrame:
    """Replace the serving table with ``report``, upsert it into the backup and
    print a preview of at most ``preview_rows`` rows.  Returns the serving
    table read back.  Write errors propagate and fail the job."""
    replace_table(report, serving_path)
    served = read_stored(spark, serving_path, REPORT)
    upsert_backup(spark, backup_path, served)
    if preview_rows > 0:
        served.show(preview_rows, truncate=False)
    return served
