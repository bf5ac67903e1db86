"""Stock position and the chance that stock covers next month's demand."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockchain.config import ModelConfig
from stockchain.functions.grid import clamp_index
from stockchain.functions.labels import labels_agree, list_labels_at_most, observation_label
from stockchain.functions.percent import percent_text, rounded_ratio_milli
from stockchain.operators.history import valid_movements

# Ranks a missing ``updated_at`` below any real time.
_NO_TIME = _dt.datetime(1, 1, 1)


def stock_snapshot(stock: DataFrame) -> DataFrame:
    """One current stock value per item code: ``item_cd, current_stock, updated_at``.

    Rows with a null stock count as absent.  The row kept has the latest
    ``updated_at`` (a null time ranks below any time), then the greatest
    stock.  Codes are compared exactly.  The maximum is taken partially before
    the shuffle, so repeated rows and repeated codes cost nothing extra.
    """
    version = F.struct(F.col("updated_at").isNotNull().alias("has_time"),
                       F.coalesce(F.col("updated_at"), F.lit(_NO_TIME).cast("timestamp_ntz")).alias("time"),
                       F.col("current_stock").alias("stock"),
                       F.col("updated_at").alias("updated_at"))
    return (stock.where(F.col("current_stock").isNotNull())
            .groupBy("item_cd").agg(F.max(version).alias("v"))
            .select("item_cd", F.col("v.stock").alias("current_stock"), F.col("v.updated_at").alias("updated_at")))


def item_summary(classified: DataFrame) -> DataFrame:
    """One row per item with everything the coverage report needs.

    Columns: ``item_cd, peak, width, top_state``; the latest month's
    ``month, quantity, state_index, status, upper``; and ``from_latest``, the
    state index of the month after each earlier month whose state equals the
    latest state; and ``transitions``, the ``(from_index, to_index)`` pairs of
    all months with a later one.  Both hold at most one entry per series month,
    so they stay small whatever the item's movement volume.

    When the series carries ``month_desc`` (see ``monthly_demand``), the
    reported ``item_desc`` is added as well: the description of the latest
    month that has one, the greatest text among that month's.

    On a classified series partitioned by ``item_cd`` this aggregate adds no
    shuffle.
    """
    latest = F.max_by(F.struct("month", "quantity", "state_index", "status", "upper"), F.col("month"))
    departures = F.collect_list(F.when(F.col("next_month").isNotNull()
                                       & (F.col("state_index") == F.col("latest_index")), F.col("next_index")))
    moved = F.struct(F.col("state_index").alias("from_index"), F.col("next_index").alias("to_index"))
    aggregates = [F.first("peak").alias("peak"), F.first("width").alias("width"),
                  F.first("top_state").alias("top_state"), latest.alias("latest"),
                  departures.alias("from_latest"),
                  F.collect_list(F.when(F.col("next_month").isNotNull(), moved)).alias("transitions")]
    described = "month_desc" in classified.columns
    if described:
        aggregates.append(F.max(F.when(F.col("month_desc").isNotNull(), F.struct("month", "month_desc")))
                          .getField("month_desc").alias("item_desc"))
    return (classified.groupBy("item_cd").agg(*aggregates)
            .select("item_cd", "peak", "width", "top_state", "latest.*", "from_latest", "transitions",
                    *(["item_desc"] if described else [])))


def latest_state(summary: DataFrame) -> DataFrame:
    """Each item's latest month: ``item_cd, item_desc, month, quantity,
    state_index, status, upper`` (from a summary that carries ``item_desc``)."""
    return summary.select("item_cd", "item_desc", "month", "quantity", "state_index", "status", "upper")


def stock_position(summary: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Place each item's stock on the item's own demand grid.

    Adds ``inventory, stock_missing, stock_index, inventoryStatusY,
    inventoryUpper, out_of_range`` to ``summary``.  Without a stock row the
    inventory is 0, the stock state is null and the upper bound 0.  Stock
    below 0 or at least ``(n + 1) * w`` is out of range and clamped into the
    grid.
    """
    stock = F.col("current_stock")
    missing = stock.isNull()
    index = clamp_index(stock, F.col("width"), F.col("top_state"))
    grid_top = (F.col("top_state") + 1) * F.col("width")
    return (summary.join(snapshot.select("item_cd", "current_stock"), "item_cd", "left")
            .withColumn("stock_missing", missing)
            .withColumn("inventory", F.coalesce(stock, F.lit(0.0)))
            .withColumn("stock_index", F.when(~missing, index))
            .withColumn("inventoryStatusY", F.when(~missing, observation_label(index)))
            .withColumn("inventoryUpper", F.when(missing, F.lit(0.0))
                        .otherwise(((index + 1) * F.col("width")).cast("double")))
            .withColumn("out_of_range", F.when(missing, F.lit(False))
                        .otherwise((stock < 0) | (stock >= grid_top)))
            .drop("current_stock"))


def _departure_counts(departures: Column) -> Column:
    """Distinct successor states with their counts: array of ``(j, n)``."""
    return F.transform(F.array_distinct(departures),
                       lambda j: F.struct(j.alias("j"), F.size(F.filter(departures, lambda e: e == j)).alias("n")))


def compat_coverage(position: DataFrame) -> DataFrame:
    """Coverage summed from the compatible matrix row of the latest state.

    Adds ``coverage`` (may exceed 1; null when no cell qualifies) to a
    ``stock_position`` frame.  Only the row of the latest state ``x`` is
    needed, so the quadratic matrix is never built:

    * the row total is ``N(x) + n`` when ``x`` is also a list label, else
      ``N(x)``;
    * an observed successor ``j`` has cell count ``N(x, j)``, plus one when
      both ``x`` and ``j`` are list labels;
    * every other list label of the item is a cell with count one when ``x``
      is a list label.

    A cell passes when its label is at most the stock label in binary text
    order (all cells pass without stock).  Each cell is rounded to three
    places before summing.  Observation labels sort like their indices, so
    observed successors are compared by index; list labels are counted in
    closed form (``list_labels_at_most``).
    """
    x = F.col("state_index")
    n = F.col("top_state")
    s = F.col("stock_index")
    missing = F.col("stock_missing")
    x_listed = labels_agree(x)
    total = F.size("from_latest") + F.when(x_listed, n).otherwise(F.lit(0))
    cells = _departure_counts(F.col("from_latest"))

    def passes(j: Column) -> Column:
        return missing | (j <= s)

    def cell_milli(c: Column) -> Column:
        prior = F.when(x_listed & labels_agree(c["j"]), F.lit(1)).otherwise(F.lit(0))
        return F.when(passes(c["j"]), rounded_ratio_milli(c["n"] + prior, total)).otherwise(F.lit(0))

    observed_milli = F.aggregate(cells, F.lit(0).cast("long"), lambda acc, c: acc + cell_milli(c))
    observed_pass = F.size(F.filter(cells, lambda c: passes(c["j"])))
    observed_listed_pass = F.size(F.filter(cells, lambda c: passes(c["j"]) & labels_agree(c["j"])))
    listed_pass = F.when(missing, n + 1).otherwise(list_labels_at_most(n, s))
    unseen = F.when(x_listed, listed_pass - observed_listed_pass).otherwise(F.lit(0))
    milli = observed_milli + unseen * F.coalesce(rounded_ratio_milli(F.lit(1), total), F.lit(0))
    has_cell = (observed_pass > 0) | (unseen > 0)
    return position.withColumn("coverage", F.when(has_cell, milli / 1000.0))


def corrected_coverage(position: DataFrame) -> DataFrame:
    """True add-one smoothed coverage, rounded half up to three places.

    Adds ``coverage = (N(x, <= s) + s + 1) / (N(x) + n + 1)`` to a
    ``stock_position`` frame, where ``N(x)`` counts departures from the
    latest state and ``N(x, <= s)`` those into a state at most the stock
    state; 0 without stock.  It lies in ``[0, 1]`` and never falls as stock
    rises.
    """
    s = F.col("stock_index")
    covered = F.size(F.filter("from_latest", lambda j: j <= s)) + s + 1
    total = F.size("from_latest") + F.col("top_state") + 1
    milli = rounded_ratio_milli(covered, total)
    return position.withColumn("coverage", F.when(F.col("stock_missing"), F.lit(0.0)).otherwise(milli / 1000.0))


def coverage_format(coverage: DataFrame) -> DataFrame:
    """Add ``probability``, the percentage text of ``coverage``."""
    return coverage.withColumn("probability", percent_text(F.col("coverage")))


def dormant_stock(snapshot: DataFrame, movements: DataFrame, config: ModelConfig,
                  lookback_months: int | None = None) -> DataFrame:
    """Items with stock on hand but no valid movement in the look-back:
    ``item_cd, current_stock``.

    Moving item codes are reduced to distinct codes before the shuffle, so a
    hot item's rows never meet in one task.
    """
    moved = valid_movements(movements, config, lookback_months).select("item_cd").distinct()
    return (snapshot.where(F.col("current_stock") > 0)
            .join(moved, "item_cd", "left_anti")
            .select("item_cd", "current_stock"))


def lowest_coverage_items(report: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` stocked items least likely to cover next month's demand.

    Ties go to the smaller code in binary order.  The top-k is taken per task
    before a single bounded merge.
    """
    top = (report.where(~F.col("stock_missing"))
           .orderBy(F.col("coverage").asc_nulls_last(), F.col("item_cd").asc())
           .limit(k))
    order = Window.orderBy(F.col("coverage").asc_nulls_last(), F.col("item_cd").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "item_cd", "item_desc",
                      "coverage", "probability", "inventory", "currentQuantity")
