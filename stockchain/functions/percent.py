"""Exact rounding of ratios and the report's percentage text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker written instead of a percentage when no matrix cell qualifies.
NO_MATRIX_ROW = "9999%"


def rounded_ratio_milli(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to three places, as an exact
    integer number of thousandths: ``(2000 a + b) div (2 b)`` for ``a, b >= 0``.

    Integer arithmetic avoids the double-rounding cases that ``round`` on a
    floating-point quotient can hit.  Null when the denominator is 0.
    """
    a = numerator.cast("long")
    b = denominator.cast("long")
    return F.when(b > 0, F.floor((a * 2000 + b) / (b * 2)).cast("long"))


def percent_text(coverage: Column) -> Column:
    """Render a coverage as the report's percentage text.

    ``coverage * 100`` is rounded half up to two places and written as a plain
    decimal with at least one and at most two decimals: 0.666 gives ``66.6%``,
    1 gives ``100.0%``, 0.0005 gives ``0.05%``.  A null coverage gives
    ``9999%``.
    """
    hundredths = F.round(coverage * 100, 2).cast("decimal(38,2)").cast("string")
    trimmed = F.regexp_replace(hundredths, r"(\.[0-9])0$", "$1")
    return F.when(coverage.isNull(), F.lit(NO_MATRIX_ROW)).otherwise(F.concat(trimmed, F.lit("%")))
