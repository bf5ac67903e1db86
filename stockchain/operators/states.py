"""Demand states: the per-item grid, state labels and the state space."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockchain.functions.grid import bin_width, clamp_index, top_state
from stockchain.functions.labels import list_label, observation_label
from stockchain.functions.timeparse import month_text


def state_grid(peaks: DataFrame) -> DataFrame:
    """Bin width and number of states from each item's peak:
    ``item_cd, width, top_state, states`` (states are ``0..top_state``)."""
    width = bin_width(F.col("peak"))
    return (peaks.select("item_cd", "peak", width.alias("width"))
            .select("item_cd", "width", top_state(F.col("peak"), F.col("width")).alias("top_state"))
            .withColumn("states", F.col("top_state") + 1))


def classify_series(series: DataFrame) -> DataFrame:
    """Give every month of every item's series its state and its successor.

    Input: ``item_cd, month, quantity`` (the gap-filled series).  Adds the
    item's ``peak``, ``width`` and ``top_state``; the row's ``state_index``,
    ``status`` (observation label) and ``upper``; the next observed month's
    ``next_month``, ``next_index`` and ``next_status`` (null on the latest
    row); and ``latest_index``, the state of the item's latest month.

    One sort by item and month serves every window here; when the input is
    already partitioned by ``item_cd`` (as ``month_gap_fill`` leaves it) no
    shuffle is added.  A series holds at most one row per month of the
    look-back window, so no window partition grows with the data volume.
    """
    ordered = Window.partitionBy("item_cd").orderBy("month")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_grid = (series
                 .withColumn("peak", F.max("quantity").over(whole))
                 .withColumn("width", bin_width(F.col("peak")))
                 .withColumn("top_state", top_state(F.col("peak"), F.col("width")))
                 .withColumn("state_index", clamp_index(F.col("quantity"), F.col("width"), F.col("top_state"))))
    return (with_grid
            .withColumn("status", observation_label(F.col("state_index")))
            .withColumn("upper", (F.col("state_index") + 1) * F.col("width"))
            .withColumn("next_month", F.lead("month").over(ordered))
            .withColumn("next_index", F.lead("state_index").over(ordered))
            .withColumn("next_status", F.lead("status").over(ordered))
            .withColumn("latest_index", F.last("state_index").over(whole)))


def demand_states(classified: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Every series row with its state label and upper bound:
    ``item_cd, item_desc, insert_month, quantity, state_index, status, upper``.

    ``descriptions`` gives the item's reported description (the
    ``item_desc`` of ``item_summary``), the same on all its rows.  Both sides
    lie partitioned by item, so neither is gathered for a broadcast.
    """
    return (classified.join(descriptions.hint("shuffle_hash"), "item_cd", "left")
            .select("item_cd", "item_desc", month_text(F.col("month")).alias("insert_month"),
                    "quantity", "state_index", "status", "upper"))


def state_space(grid: DataFrame) -> DataFrame:
    """Every state of every item with both labels:
    ``item_cd, state_index, status, list_label``."""
    return (grid.select("item_cd", F.explode(F.sequence(F.lit(0).cast("long"), F.col("top_state")))
                        .alias("state_index"))
            .withColumn("status", observation_label(F.col("state_index")))
            .withColumn("list_label", list_label(F.col("state_index"))))


def checked_top_state(grid: DataFrame, max_states: int):
    """``top_state`` that fails the job, naming the item, when the item has
    more than ``max_states`` states."""
    message = F.concat(F.lit("item "), F.col("item_cd"), F.lit(" has "),
                       F.col("states").cast("string"),
                       F.lit(f" demand states, above the limit of {max_states}"))
    return F.when(F.col("states") > max_states, F.raise_error(message).cast("long")).otherwise(
        F.col("top_state"))


def state_pair_grid(grid: DataFrame, max_states: int | None = None) -> DataFrame:
    """Every ordered pair of an item's states: ``item_cd, from_index, to_index``.

    The grid is quadratic in the number of states.  With ``max_states``, an
    item with more states fails the job with an error naming it.  Both
    explodes run inside the item's row: no shuffle, no cross join.
    """
    top = F.col("top_state") if max_states is None else checked_top_state(grid, max_states)
    states = F.sequence(F.lit(0).cast("long"), top)
    return (grid.select("item_cd", F.explode(states).alias("from_index"), "top_state")
            .select("item_cd", "from_index",
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("top_state"))).alias("to_index")))
