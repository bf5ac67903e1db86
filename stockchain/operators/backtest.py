"""The demand chain at past month ends, and how well it forecast the month that followed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockchain.config import ModelConfig
from stockchain.functions.grid import bin_width, clamp_index, top_state
from stockchain.operators.history import history_scan
from stockchain.operators.series import monthly_demand


def _total(values: Column, of=lambda v: v) -> Column:
    """Sum of ``of`` over an array of whole numbers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + of(v))


def past_models(movements: DataFrame, config: ModelConfig, test_months: int = 12) -> DataFrame:
    """The chain of every item as it stood at the end of each of the last
    ``test_months`` months before the current one, and what followed.

    One row per origin month and item with history in that month's look-back
    window: ``item_cd, origin_month, width, top_state, states`` (the state of
    every month of the series, oldest first), ``state_index`` (the last of
    them), ``actual_quantity``, ``actual_index`` and ``beyond_grid``.

    The movements are read, de-duplicated and summed once, over a window long
    enough for all origins.  An item's monthly sums then fit in one small map,
    from which each origin takes its own months; nothing is shuffled again.
    """
    if test_months < 1:
        raise ValueError("test_months must be at least 1")
    window = replace(config, history_months=config.history_months + test_months)
    by_item = (monthly_demand(history_scan(movements, window)).groupBy("item_cd")
               .agg(F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias("by_month")))
    origins = F.sequence(F.lit(config.months_back(test_months)), F.lit(config.months_back(1)), F.expr("INTERVAL 1 MONTH"))
    origin = F.col("origin_month")
    seen = F.filter(F.map_keys("by_month"),
                    lambda m: m.between(F.add_months(origin, -config.history_months), origin))
    filled = F.sequence(F.add_months(origin, -config.fill_months), origin, F.expr("INTERVAL 1 MONTH"))
    actual = F.coalesce(F.col("by_month")[F.add_months(origin, 1)], F.lit(0.0))
    width, top = F.col("width"), F.col("top_state")
    return (by_item.select("item_cd", "by_month", F.explode(origins).alias("origin_month"))
            .withColumn("seen", seen).where(F.size("seen") > 0)
            .withColumn("months", F.array_sort(F.array_union("seen", filled)))
            .select("item_cd", "origin_month", actual.alias("actual_quantity"),
                    F.transform("months", lambda m: F.coalesce(F.col("by_month")[m], F.lit(0.0))).alias("quantities"))
            .withColumn("peak", F.array_max("quantities"))
            .withColumn("width", bin_width(F.col("peak")))
            .withColumn("top_state", top_state(F.col("peak"), width))
            .withColumn("states", F.transform("quantities", lambda q: clamp_index(q, width, top)))
            .select("item_cd", "origin_month", "width", "top_state", "states",
                    F.element_at("states", -1).alias("state_index"), "actual_quantity",
                    clamp_index(F.col("actual_quantity"), width, top).alias("actual_index"),
                    (F.col("actual_quantity") >= (top + 1) * width).alias("beyond_grid")))


def _with_successors(models: DataFrame) -> DataFrame:
    """Add ``successors``: the states that followed the latest state in the series."""
    moved = F.zip_with(F.expr("slice(states, 1, size(states) - 1)"), F.expr("slice(states, 2, size(states))"),
                       lambda a, b: F.when(a == F.col("state_index"), b))
    return models.withColumn("successors", F.filter(moved, lambda s: s.isNotNull()))


def forecast_backtest(models: DataFrame) -> DataFrame:
    """The probability that each past chain gave to the demand that followed:
    ``item_cd, origin_month, state_index, actual_quantity, actual_index,
    beyond_grid, probability`` (from :func:`past_models`)."""
    hits = F.size(F.filter("successors", lambda s: s == F.col("actual_index")))
    probability = (hits + 1) / (F.size("successors") + F.col("top_state") + 1)
    return _with_successors(models).select("item_cd", "origin_month", "state_index", "actual_quantity",
                                           "actual_index", "beyond_grid", probability.alias("probability"))


def _squared_error(observed: Column) -> Column:
    """Sum over the states ``s`` of ``(F(s) - h(s)) ** 2``.

    ``F(s)`` is the add-one smoothed share of ``observed`` states up to ``s``,
    ``h(s)`` is 1 from the actual state on.  With ``c(s)`` observed states up
    to ``s`` this needs the sums of ``(c(s) + s + 1) ** 2`` over all states
    and of ``c(s) + s + 1`` from the actual state on, which are whole numbers
    in closed form: one pass over the observed states, none over the grid.
    """
    states, actual = F.col("top_state") + 1, F.col("actual_index")
    total = (F.size(observed) + states).cast("double")
    ranked = F.transform(F.array_sort(observed), lambda y, i: (states - y) * (2 * i + 1))
    squares = (_total(ranked) + _total(observed, lambda y: states * (states + 1) - y * (y + 1))
               + F.expr("(top_state + 1) * (top_state + 2) * (2 * top_state + 3) div 6"))
    from_actual = (_total(observed, lambda y: states - F.greatest(y, actual))
                   + F.expr("((top_state + 1) * (top_state + 2) - actual_index * (actual_index + 1)) div 2"))
    return squares / (total * total) - 2 * from_actual / total + (states - actual)


def forecast_skill(models: DataFrame) -> DataFrame:
    """Mean forecast errors of each item's chain and of its plain demand
    frequencies: ``item_cd, months, chain_error, frequency_error``.

    An error is the bin width times the summed squared distance between the
    forecast's cumulative distribution and the month's actual state.
    """
    width = F.col("width")
    errors = _with_successors(models).select(
        "item_cd", (width * _squared_error(F.col("successors"))).alias("chain"),
        (width * _squared_error(F.col("states"))).alias("frequency"))
    return errors.groupBy("item_cd").agg(F.count("*").alias("months"), F.avg("chain").alias("chain_error"),
                                         F.avg("frequency").alias("frequency_error"))


def demand_change_points(series: DataFrame) -> DataFrame:
    """The month in which each item's demand level shifted most:
    ``item_cd, change_month, statistic, p_value, mean_before, mean_after``.

    The statistic of a cut is the number of pairs across it that rise minus
    those that fall.  Pairs on one side cancel out, so it is the running sum of
    each month's greater minus its smaller months, which ranks give.  Without
    any such difference the month and both means are null.

    ``series`` is the gap-filled monthly series; all windows use its
    partitioning by item and at most one row per month.
    """
    windows = "PARTITION BY item_cd ORDER BY"
    ranked = series.select(
        "item_cd", "month", "quantity",
        F.expr(f"rank() OVER ({windows} quantity DESC) - rank() OVER ({windows} quantity)").alias("balance"))
    after = "ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    cuts = ranked.select(
        "item_cd", F.expr(f"lead(month) OVER ({windows} month)").alias("change_month"),
        F.expr(f"sum(balance) OVER ({windows} month)").cast("long").alias("statistic"),
        F.expr(f"avg(quantity) OVER ({windows} month)").alias("mean_before"),
        F.expr(f"avg(quantity) OVER ({windows} month {after})").alias("mean_after"),
        F.expr("count(*) OVER (PARTITION BY item_cd)").cast("double").alias("m"))
    # Of equal statistics the earliest month is the smallest cut; the last row is no cut and sums to 0.
    first = F.struct(F.abs("statistic").alias("size"), F.datediff(F.lit("1970-01-01"), F.col("change_month")),
                     "statistic", "change_month", "mean_before", "mean_after")
    best = cuts.groupBy("item_cd").agg(F.max(first).alias("best"), F.first("m").alias("m"))
    moved, m = F.col("best.size") > 0, F.col("m")
    p_value = F.least(2 * F.exp(-6 * F.pow("best.statistic", F.lit(2)) / (F.pow(m, F.lit(3)) + m * m)), F.lit(1.0))
    return best.select("item_cd", F.when(moved, F.col("best.change_month")).alias("change_month"), "best.statistic",
                       p_value.alias("p_value"), F.when(moved, F.col("best.mean_before")).alias("mean_before"),
                       F.when(moved, F.col("best.mean_after")).alias("mean_after"))
