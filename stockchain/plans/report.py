"""The safety-stock coverage report as one lazy plan.

For each item with outbound history in the look-back window, the report
gives the latest month's demand and state, where the stock on hand falls on
the item's demand grid, and the chance that this stock covers next month's
demand under the item's Markov chain.

Shuffles of the whole plan:

1. movements, de-duplicated on ``id`` (the only shuffle of raw rows, and
   evenly spread whatever the item skew);
2. monthly sums on ``(item_cd, month)``, after partial aggregation;
3. the monthly series on ``item_cd``, reused by the windows and the
   per-item summary;
4. the stock snapshot on ``item_cd``, after partial aggregation.

The reported description rides along with the monthly sums (the month's
greatest description) and is settled in the per-item summary, so the
movements are scanned once.

The quadratic transition matrix is never materialized: only the row of the
latest state matters, and it is summed in closed form per item.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockchain.config import COMPAT, ModelConfig
from stockchain.operators.coverage import (compat_coverage, corrected_coverage, coverage_format,
                                           item_summary, stock_position, stock_snapshot)
from stockchain.operators.history import history_scan
from stockchain.operators.series import month_gap_fill, monthly_demand
from stockchain.operators.states import classify_series
from stockchain.schemas import REPORT_COLUMNS


@dataclass(frozen=True)
class ModelFrames:
    """Intermediate frames of the model, for callers that need several."""

    history: DataFrame
    demand: DataFrame
    series: DataFrame
    classified: DataFrame
    summary: DataFrame
    descriptions: DataFrame


def model_frames(movements: DataFrame, config: ModelConfig) -> ModelFrames:
    """Build the model's intermediate frames from landed movements."""
    return _frames(history_scan(movements, config), config)


def _frames(history: DataFrame, config: ModelConfig) -> ModelFrames:
    described = monthly_demand(history, with_description=True)
    series = month_gap_fill(described, config)
    classified = classify_series(series)
    summary = item_summary(classified)
    return ModelFrames(history=history, demand=described.drop("month_desc"), series=series.drop("month_desc"),
                       classified=classified, summary=summary, descriptions=summary.select("item_cd", "item_desc"))


def model_frames_from_history(history: DataFrame, config: ModelConfig) -> ModelFrames:
    """Build the model's frames from a movement history that already holds
    one row per id (``id, item_cd, item_desc, month, quantity``)."""
    window = history.where(F.col("month").between(F.lit(config.history_start), F.lit(config.current_month)))
    return _frames(window, config)


def report_from_frames(frames: ModelFrames, stock: DataFrame, config: ModelConfig) -> DataFrame:
    """The coverage report from model frames and raw stock rows."""
    position = stock_position(frames.summary, stock_snapshot(stock))
    covered = compat_coverage(position) if config.mode == COMPAT else corrected_coverage(position)
    return coverage_format(covered).select(
        "item_cd", "item_desc",
        F.lit(config.as_of_date.isoformat()).alias("insert_date"),
        F.col("inventory").cast("double").alias("inventory"),
        F.col("peak").cast("double").alias("maxQuantity"),
        F.lit(float(config.demand)).alias("demand"),
        F.col("quantity").cast("double").alias("currentQuantity"),
        F.col("status").alias("currentStatusX"),
        F.col("upper").cast("double").alias("currentUpper"),
        "inventoryStatusY",
        F.col("inventoryUpper").cast("double").alias("inventoryUpper"),
        "probability", "coverage", "stock_missing", "out_of_range",
    ).select(*REPORT_COLUMNS)


def safety_stock_report(movements: DataFrame, stock: DataFrame, config: ModelConfig) -> DataFrame:
    """The coverage report from landed movements and raw stock rows.

    One row per item of the movement history in the window; items with stock
    but no such history are absent (see ``dormant_stock``).  ``config.mode``
    picks the compatible or the corrected arithmetic.
    """
    return report_from_frames(model_frames(movements, config), stock, config)
