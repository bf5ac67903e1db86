"""The demand grid: bin width and number of states from an item's peak."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bin width tiers: (largest rounded-up peak for the tier, width).  Above the
# last bound the width is WIDEST_BIN.
WIDTH_TIERS = ((1200, 10), (12000, 100), (120000, 1000))
WIDEST_BIN = 10000


def bin_width(peak: Column) -> Column:
    """Bin width of an item: 10, 100, 1000 or 10000 by its rounded-up peak."""
    ceiling = F.ceil(peak)
    expr = None
    for bound, width in WIDTH_TIERS:
        cond = ceiling <= bound
        expr = F.when(cond, F.lit(width)) if expr is None else expr.when(cond, F.lit(width))
    return expr.otherwise(F.lit(WIDEST_BIN)).cast("long")


def top_state(peak: Column, width: Column) -> Column:
    """Index ``n`` of the highest state: rounded-up peak divided by the width,
    rounded down, never below 0.  States run from 0 to ``n``."""
    return F.greatest(F.floor(F.ceil(peak) / width), F.lit(0)).cast("long")


def clamp_index(value: Column, width: Column, top: Column) -> Column:
    """State index of a quantity: ``floor(value / width)`` clamped to ``0..top``."""
    raw = F.floor(value / width)
    return F.least(F.greatest(raw, F.lit(0)), top).cast("long")
