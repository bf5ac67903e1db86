"""Mixing a corpus to target weights by iterative proportional fitting.

The tokens of each cell of source, language and topic get a factor; the factors are raked until the weighted tokens have
the wanted share for every source, every language and every topic at once.  Scaled to the wanted size of the mix, a factor
says how often a document of its cell is wanted: below one it is the probability to keep the document, and above one the
document is kept and repeated.  Everything runs in DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.llm.corpus import documents, stored

DIMENSIONS = ("source", "lang", "topic")
DAMPING = 0.9
TOLERANCE = 1e-4
SWEEPS = 50


def text_topic(text: Column) -> Column:
    """A coarse topic from marks in the text itself; the first that applies holds, and prose is the rest."""
    low = F.lower(text)
    return (F.when(low.contains("licensed under") | low.contains("rights reserved"), "legal")
            .when(text.contains("@") | text.contains("http"), "contact")
            .when(text.contains(" | "), "table")
            .when(text.contains("###") | text.contains("***"), "markup")
            .otherwise("prose"))


def damped_targets(cells: DataFrame, dimension: str, damping: float) -> DataFrame:
    """Wanted shares of one dimension: present shares to the power ``damping``, which lifts rare values."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(damping)).alias("part"))
    return sums.crossJoin(sums.agg(F.sum("part").alias("whole"))).select(
        dimension, (F.col("part") / F.col("whole")).alias("target"))


def cell_factors(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """``cells`` (one row for each combination of the dimensions, with ``tokens``) with a ``factor`` each.

    ``targets`` gives ``dimension value, target`` for each dimension; a value without a target has the target 0.  Each
    sweep scales the factors to every dimension in turn.  The fit ends when no share is off by more than ``TOLERANCE``
    (of all tokens), or after ``SWEEPS`` sweeps when the targets contradict each other.

    Every join is written out.  Sums and cells both come from what the join before it made, so a plan over several of them
    would double with each, and all its small tables would be broadcast from the driver's memory at once.
    """
    fitted = cells.withColumn("factor", F.lit(1.0))
    for dimension, target in targets.items():
        name = f"target_{dimension}"
        fitted = stored(fitted.join(target.select(dimension, F.col("target").alias(name)), dimension, "left")
                        .withColumn(name, F.coalesce(name, F.lit(0.0))), "targets")
    off = [f"off_{dimension}" for dimension in targets]
    for _ in range(SWEEPS):
        fitted = fitted.drop(*off)
        for dimension in targets:
            sums = fitted.groupBy(dimension).agg(F.sum(F.col("tokens") * F.col("factor")).alias("now"))
            target = F.col(f"target_{dimension}")
            ratio = F.when(F.col("now") > 0, target / F.col("now")).otherwise(0.0)
            fitted = stored(fitted.join(sums, dimension).withColumn("factor", F.col("factor") * ratio)
                            .withColumn(f"off_{dimension}", F.abs(target - F.col("now"))).drop("now"), "factors")
        if (fitted.agg(F.max(F.greatest(*off))).first()[0] or 0) <= TOLERANCE:
            break
    return fitted.drop(*off, *(f"target_{dimension}" for dimension in targets))


def mixing_weights(docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, damping: float = DAMPING,
                   seed: int = 0, target_tokens: int | None = None) -> DataFrame:
    """``doc_id, source, lang, topic, n_tokens, probability, repeats, kept`` for every document.

    ``docs`` needs ``doc_id, text, source, lang``; a column ``topic`` is used if it is there and otherwise derived from
    the text.  Without ``targets``, shares are damped present shares.  The mix is to have ``target_tokens`` tokens, by
    default as many as ``docs``.  A cell that has more than the mix wants of it is sampled with ``probability``; one that
    has less is kept whole, and each of its documents counts ``repeats`` times (a fraction is a weight, not a copy).  The
    kept documents, counted so, are expected to have the fitted shares and the wanted size.

    Whether a document is kept depends on its id, its probability and ``seed`` alone.  Null sources, languages and topics
    count as empty ones.  Documents without words weigh nothing and follow their cell; a cell without any words is kept.
    """
    topic = F.col("topic") if "topic" in docs.columns else text_topic(F.col("text"))
    words = F.when(F.trim("text") == "", 0).otherwise(F.size(F.split("text", " ")))
    rows = docs.select("doc_id", *(F.coalesce(c, F.lit("")).alias(n) for n, c in
                                   (("source", F.col("source")), ("lang", F.col("lang")), ("topic", topic))),
                       F.coalesce(words, F.lit(0)).cast("long").alias("n_tokens"))
    rows = stored(rows, "weighed")
    cells = stored(rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    filled = cells.where("tokens > 0")
    factors = cell_factors(filled, targets or {d: damped_targets(filled, d, damping) for d in DIMENSIONS})
    present, fitted = factors.agg(F.sum("tokens"), F.sum(F.col("tokens") * F.col("factor"))).first()
    scale = (present if target_tokens is None else target_tokens) / fitted if fitted else 0.0
    wanted = factors.select(*DIMENSIONS, (F.col("factor") * scale).alias("wanted"))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(2**53)
    times = F.coalesce("wanted", F.lit(1.0))
    return (rows.join(wanted, list(DIMENSIONS), "left")
            .select("doc_id", *DIMENSIONS, "n_tokens", F.least(times, F.lit(1.0)).alias("probability"),
                    F.greatest(times, F.lit(1.0)).alias("repeats"))
            .withColumn("kept", drawn < F.col("probability")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling decision for every row of the ``documents`` table under damped shares."""
    return mixing_weights(documents(spark, tables_dir))
