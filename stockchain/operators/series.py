"""Monthly demand series per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockchain.config import ModelConfig

# Monthly sums are taken on decimals so that the order in which a cluster
# adds the rows cannot move a total across a bin edge.
SUM_TYPE = "decimal(38,15)"


def monthly_demand(history: DataFrame, with_description: bool = False) -> DataFrame:
    """Total quantity per item and month: ``item_cd, month, quantity``.

    ``history`` holds one row per movement (see ``history_scan``).  The
    description is not part of the key, so a renamed item still gives one row
    per month.  Partial sums are taken before the shuffle.  A month with a
    quantity that is not a number, or infinite, has such a sum.

    With ``with_description`` the month's greatest non-null description is
    added as ``month_desc``, so that the reported description can be derived
    from the series without a second pass over the movements.
    """
    quantity = F.col("quantity")
    finite = F.abs(quantity) < float("inf")
    exact = F.sum(F.when(finite, quantity.cast(SUM_TYPE))).cast("double")
    aggregates = [F.when(F.bool_or(~finite), F.sum(quantity)).otherwise(exact).alias("quantity")]
    if with_description:
        aggregates.append(F.max("item_desc").alias("month_desc"))
    return history.groupBy("item_cd", "month").agg(*aggregates)


def _spine(config: ModelConfig):
    return F.sequence(F.lit(config.fill_start), F.lit(config.current_month), F.expr("INTERVAL 1 MONTH"))


def month_spine(items: DataFrame, config: ModelConfig) -> DataFrame:
    """The last ``fill_months + 1`` months for every item:
    ``item_cd, month, months_back`` (``fill_months`` for the oldest, 0 for T)."""
    t = F.lit(config.current_month)
    return (items.select("item_cd").distinct()
            .select("item_cd", F.explode(_spine(config)).alias("month"))
            .withColumn("months_back", F.months_between(t, F.col("month")).cast("int")))


def month_gap_fill(demand: DataFrame, config: ModelConfig) -> DataFrame:
    """Monthly demand with the last ``fill_months + 1`` months completed by zeros.

    Older months keep their gaps.  The result is each item's series:
    ``item_cd, month, quantity``, hash-partitioned by ``item_cd``.

    Each item's observed months are gathered into one map, bounded by the
    ``history_months + 1`` months of the look-back window whatever the item's
    volume, and exploded against the month spine.  This costs one shuffle on
    ``item_cd``, and the partitioning it leaves behind is reused by every
    per-item window and aggregate downstream.

    A ``month_desc`` column of ``demand`` is carried along (null on filled
    months).
    """
    carried = [c for c in ("month_desc",) if c in demand.columns]
    value = F.struct("quantity", *carried)
    by_item = demand.groupBy("item_cd").agg(
        F.map_from_entries(F.collect_list(F.struct("month", value.alias("v")))).alias("by_month"))
    months = F.array_union(F.map_keys("by_month"), _spine(config))
    observed = F.col("by_month")[F.col("month")]
    return (by_item.select("item_cd", "by_month", F.explode(months).alias("month"))
            .select("item_cd", "month", F.coalesce(observed["quantity"], F.lit(0.0)).alias("quantity"),
                    *[observed[c].alias(c) for c in carried]))


def peak_demand(series: DataFrame) -> DataFrame:
    """Largest monthly quantity of each item's series: ``item_cd, peak``."""
    return series.groupBy("item_cd").agg(F.max("quantity").alias("peak"))
