"""Stock planning on the demand chain: how much stock is needed, and how long stock lasts."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def replenishment_plan(position: DataFrame, target: float = 0.95) -> DataFrame:
    """The stock that covers next month's demand with chance ``target``:
    ``item_cd, item_desc, inventory, needed_index, needed_stock, shortfall``.

    Under the smoothed chain, stock up to state ``s`` covers next month with
    chance ``(N(x, <= s) + s + 1) / (N(x) + n + 1)``.  With the successors of
    the latest state ``x`` in ascending order ``y1 <= y2 ...``, at least ``k``
    of them are covered from ``yk`` on, so the smallest sufficient state is the
    least of ``max(yk, needed count - k - 1)`` over all ``k``: no state in
    between is looked at.  ``target`` counts as the decimal number it is
    written as, and fractions are compared exactly.

    ``position`` is a ``stock_position`` frame with ``item_desc``.
    """
    if not 0 < target <= 1:
        raise ValueError("target must be above 0 and at most 1")
    total = F.size("from_latest") + F.col("top_state") + 1
    count = F.ceil(F.lit(Decimal(str(target))) * total.cast("decimal(18,0)")).cast("long")
    observed = F.transform(F.array_sort("from_latest"), lambda y, i: F.greatest(y, F.col("_count") - i - 2))
    unobserved = F.greatest(F.col("_count") - 1, F.lit(0).cast("long"))
    upper = (F.col("needed_index") + 1) * F.col("width")
    return (position.withColumn("_count", count)
            .withColumn("needed_index", F.least(unobserved, F.array_min(observed)))
            .select("item_cd", "item_desc", F.col("inventory").cast("double").alias("inventory"), "needed_index",
                    upper.alias("needed_stock"), F.greatest(upper - F.col("inventory"), F.lit(0.0)).alias("shortfall")))


def chance_within(origins: np.ndarray, successors: np.ndarray, top: int, start: int, budget: int,
                  months: int) -> float:
    """Chance that the states of the next ``months`` months add up to ``budget`` at most.

    ``origins`` and ``successors`` are the observed transitions of a chain on
    the states ``0..top``, to each of whose cells smoothing adds one.  Goes
    backwards month by month; ``within[r]`` is the chance to stay within ``r``
    from a state on.  All states without observed departures share one such
    row, and the smoothed part of every step is a difference of running sums,
    so the matrix of all cells is never needed.
    """
    if budget >= months * top:
        return 1.0
    known, counts = np.unique(np.append(origins, start), return_counts=True)
    totals = counts - (known == start) + top + 1
    pairs, times = np.unique(np.stack([origins, successors]), axis=1, return_counts=True)
    rest = np.ones(budget + 1)
    within = {state: rest for state in known.tolist()}
    low = np.maximum(np.arange(budget + 1) - top, 0)
    for _ in range(months):
        sums = np.concatenate([[0.0], np.cumsum(rest)])
        smoothed = sums[1:] - sums[low]
        for state, row in within.items():
            if state <= budget:
                smoothed[state:] += (row - rest)[:budget + 1 - state]
        step = {state: smoothed.copy() for state in within}
        for origin, successor, n in zip(*pairs.tolist(), times.tolist()):
            if successor <= budget:
                step[origin][successor:] += n * within.get(successor, rest)[:budget + 1 - successor]
        rest = smoothed / (top + 1)
        within = {state: row / total for (state, row), total in zip(step.items(), totals.tolist())}
    return float(min(within[start][budget], 1.0))


@F.pandas_udf(DoubleType())
def _chances_within(origins: pd.Series, successors: pd.Series, top: pd.Series, start: pd.Series, budget: pd.Series,
                    months: pd.Series) -> pd.Series:
    return pd.Series([chance_within(*row) for row in zip(origins, successors, top, start, budget, months)],
                     dtype="float64")


def lead_time_coverage(position: DataFrame, lead_months: int = 3) -> DataFrame:
    """How likely the stock lasts for the total demand of ``lead_months`` months:
    ``item_cd, inventory, stock_missing, coverage``.

    A month in state ``y`` uses ``y`` bin widths of stock.  ``coverage`` is the
    unrounded chance, under the smoothed chain from the latest state on, that
    the months together use no more than the stock; 0 without a stock row.  It
    never falls as stock rises and never rises with ``lead_months``.

    ``position`` is a ``stock_position`` frame.  One item needs about 67 rows
    of as many numbers as its demand has bin widths over the lead time.
    """
    if lead_months < 1:
        raise ValueError("lead_months must be at least 1")
    most = F.col("top_state") * lead_months
    budget = F.least(F.greatest(F.floor(F.col("inventory") / F.col("width")), F.lit(0)), most).cast("long")
    chance = _chances_within(F.col("transitions.from_index"), F.col("transitions.to_index"), F.col("top_state"),
                             F.col("state_index"), budget, F.lit(lead_months))
    return position.select("item_cd", F.col("inventory").cast("double").alias("inventory"), "stock_missing",
                           F.when(F.col("stock_missing"), F.lit(0.0)).otherwise(chance).alias("coverage"))
