"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockchain.llm.corpus import stored


def local_components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row reaches over a symmetric matrix of links."""
    linked = linked | np.eye(len(ids), dtype=bool)
    order = np.argsort(ids)
    linked, label = linked[np.ix_(order, order)], np.arange(len(ids))
    while True:
        reached = np.where(linked, label, len(ids)).min(axis=1)
        reached = reached[reached]
        if (reached == label).all():
            out = np.empty(len(ids), dtype=np.int64)
            out[order] = ids[order][label]
            return out
        label = reached


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id: ``id, component`` from ``links`` with the columns ``a`` and ``b``.

    Alternates large and small stars: every id hands the smallest id it knows to its larger, then to its smaller
    neighbours, until all links point at the smallest id of their component.  Neighbours are never gathered: each step
    is a minimum per id and a join, so an id with very many links is pre-aggregated and its join can be split.  Each
    step is written out, which cuts the lineage.  Links of an id with itself or with null count for nothing.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("m"))
        large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("m").alias("low"))
        large = large.where("high <> low").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high")
        edges = stored(small.select("high", F.col("m").alias("low"))
                       .unionByName(small.where("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low")))
                       .distinct(), "links")
        # Settled when every id has one link and points at an id that has none.
        several = edges.groupBy("high").count().where("count > 1").select("high")
        chained = edges.join(edges.select(F.col("high").alias("low")), "low", "left_semi").select("high")
        if several.unionByName(chained).isEmpty():
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
