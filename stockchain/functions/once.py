"""Columns that are computed once per row, however many expressions read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the column ``name`` holding ``value``, evaluated once per row.

    The value is produced by a generator over a one-element array.  The
    optimizer neither pushes filters below a generator nor copies its output
    expression into the projections above, so a text is parsed (or a message
    routed) exactly once however many members and conditions read it.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
