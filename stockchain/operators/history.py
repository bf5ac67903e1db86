"""Cleaning landed movements into the movement history.

Landed movements can hold exact copies of a row (a batch loaded twice), time
texts in several formats and unusable times.  Rows that share an ``id`` are
copies, so every operator here yields at most one row per ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockchain.config import ModelConfig
from stockchain.functions.once import evaluate_once
from stockchain.functions.timeparse import movement_month, month_text

BAD_DATETIME = "bad_datetime"
NULL_QUANTITY = "null_quantity"


def with_month(movements: DataFrame) -> DataFrame:
    """Add ``month`` (first day of the movement's month, null when the time
    text is invalid) to landed movements."""
    return evaluate_once(movements, movement_month(F.col("insert_datetime")), "month")


def valid_movements(movements: DataFrame, config: ModelConfig | None = None,
                    lookback_months: int | None = None) -> DataFrame:
    """Valid movement rows with their ``month``; copies are *not* removed.

    A row is valid when its quantity is not null and its time text is valid.
    With a ``config``, only months from ``T - lookback_months`` (default
    ``history_months``) to ``T`` are kept.  Use this where a downstream
    aggregate is insensitive to copies (a maximum, an existence test), so the
    costly global de-duplication is skipped.
    """
    rows = with_month(movements).where(F.col("quantity").isNotNull() & F.col("month").isNotNull())
    if config is not None:
        months = config.history_months if lookback_months is None else lookback_months
        rows = rows.where(F.col("month").between(F.lit(config.months_back(months)),
                                                 F.lit(config.current_month)))
    return rows


def history_scan(movements: DataFrame, config: ModelConfig) -> DataFrame:
    """Valid movements inside the look-back window, one row per ``id``.

    Columns: ``id, item_cd, item_desc, month, quantity``.  The window runs
    from ``T - history_months`` to ``T`` inclusive.  Codes and descriptions
    are kept exactly as stored.

    Rows that share an ``id`` are copies, so whole rows are compared: that
    hashes instead of sorting, and a hot item (even one holding a third of all
    rows) spreads evenly over all tasks.
    """
    rows = valid_movements(movements, config).select("id", "item_cd", "item_desc", "month", "quantity")
    return rows.distinct()


def month_normalize(movements: DataFrame) -> DataFrame:
    """Each movement's raw time text and its month written ``yyyy/MM``.

    One row per ``id``, all months; ``month`` is null exactly when the time
    text is invalid.
    """
    return (movements.select("id", "insert_datetime")
            .dropDuplicates(["id"])
            .withColumn("month", month_text(movement_month(F.col("insert_datetime")))))


def movement_validation(movements: DataFrame) -> DataFrame:
    """Classify each landed movement as valid or quarantined with a reason.

    One row per ``id``: ``id, item_cd, valid, reason``.  The reason is
    ``bad_datetime`` when the time text is invalid, else ``null_quantity``
    when the quantity is null, else null.
    """
    month = movement_month(F.col("insert_datetime"))
    reason = (F.when(month.isNull(), F.lit(BAD_DATETIME))
              .when(F.col("quantity").isNull(), F.lit(NULL_QUANTITY)))
    return (movements.select("id", "item_cd", "insert_datetime", "quantity")
            .dropDuplicates(["id"])
            .select("id", "item_cd", reason.isNull().alias("valid"), reason.alias("reason")))


def quarantined_movements(movements: DataFrame) -> DataFrame:
    """Landed movements that fail validation, one row per ``id``, with their
    reason: ``id, item_cd, item_desc, insert_datetime, quantity, reason``.

    Rows are filtered before de-duplication, so only the rejected rows are
    shuffled.
    """
    month = movement_month(F.col("insert_datetime"))
    reason = (F.when(month.isNull(), F.lit(BAD_DATETIME))
              .when(F.col("quantity").isNull(), F.lit(NULL_QUANTITY)))
    return (movements.select("id", "item_cd", "item_desc", "insert_datetime", "quantity")
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["id"]))


def split_valid(classified: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a :func:`movement_validation` result into valid rows, quarantined
    rows and the number of rows per reason."""
    valid = classified.where(F.col("valid"))
    rejected = classified.where(~F.col("valid"))
    counts = rejected.groupBy("reason").count()
    return valid, rejected, counts
