"""Removal of repeated runs of lines.

Every document is a sequence of line ids.  Prefix doubling names the run of 1, 2, 4, ... lines that begins at each line by
the names of its two halves; positions whose run occurs once drop out.  A run that occurred before, in an earlier document
or further up in the same one, is deleted.  Every longer repeat is covered by repeats of the smallest runs that count, so
the doubling ends at the longest of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.llm.corpus import documents, stored

LEAST_WORDS = 5
#: Below short sentences of boilerplate, above nearly all single words.
LEAST_CHARACTERS = 16


def smallest_runs(*measures: tuple[np.ndarray, int]) -> tuple[np.ndarray, np.ndarray]:
    """First lines and lengths of the runs that cannot lose their last or their first line.

    Each measure has an amount for every line and the least sum of a run; a run needs to reach one of them.
    """
    size = len(measures[0][0])
    line, end, begin = np.arange(size), np.full(size, size + 1), np.full(size, -1)
    for amounts, least in measures:
        total = np.concatenate([[0], np.cumsum(amounts)])
        end = np.minimum(end, np.searchsorted(total, total[:-1] + least))
        begin = np.maximum(begin, np.searchsorted(total, total[1:] - least, side="right") - 1)
    runs = np.concatenate([np.stack([line, end - line], axis=1)[end <= size],
                           np.stack([begin, line + 1 - begin], axis=1)[begin >= 0]])
    runs = np.unique(runs, axis=0)
    return runs[:, 0], runs[:, 1]


def _lines(least_words: int, least_characters: int):
    """A row for every line (``length`` 0) and one for every smallest run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                found = []
                for doc_id, text in zip(batch.column("doc_id")[low:low + 500].to_pylist(),
                                        batch.column("text")[low:low + 500].to_pylist()):
                    lines = (text or "").split("\n")
                    words = [line.split() for line in lines]
                    start, length = smallest_runs((np.array([len(w) for w in words]), least_words),
                                                  (np.array([sum(map(len, w)) for w in words]), least_characters))
                    names = np.array([xxhash.xxh3_64_intdigest(line.encode()) for line in lines], dtype=np.uint64)
                    found.append((np.full(len(lines) + len(start), doc_id), np.append(np.arange(len(lines)), start),
                                  np.append(np.zeros(len(lines), dtype=np.int64), length),
                                  np.append(names.view(np.int64), np.zeros(len(start), dtype=np.int64))))
                yield pa.record_batch([pa.array(np.concatenate([f[i] for f in found])) for i in range(4)],
                                      names=["doc_id", "line", "length", "name"])
    return run


def _repeated(named: DataFrame) -> DataFrame:
    """Rows of ``named`` whose name occurs again, with ``later``: whether it has occurred before."""
    place = F.struct("doc_id", "line")
    classes = stored(named.groupBy("name").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
                     .drop("n"), "run-names")
    return named.join(classes, "name").withColumn("later", F.col("first") != place).drop("first")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``doc_id, line`` (from 0) of every line in a run that has occurred before and has at least ``least_words`` words or
    ``least_characters`` characters."""
    rows = stored(docs.select("doc_id", "text").mapInArrow(
        _lines(least_words, least_characters), "doc_id long, line long, length long, name long"), "lines")
    runs = rows.where("length > 0").select("doc_id", "line", "length")
    longest = runs.agg(F.max("length")).first()[0] or 0
    level, named, found = 1, rows.where("length = 0").select("doc_id", "line", "name"), None
    while level <= longest:
        named = stored(_repeated(named), "runs")
        halves = runs.where(F.col("length").between(level, 2 * level - 1)).join(
            named.select("doc_id", "line", "name", "later"), ["doc_id", "line"])
        # A run of exactly this many lines has its name; a longer one is named by the two that cover it.
        short = halves.where(F.col("length") == level).where("later").select("doc_id", "line", "length")
        ends = named.select("doc_id", F.col("line").alias("second"), F.col("name").alias("other"))
        wide = (halves.where(F.col("length") > level).withColumn("second", F.col("line") + F.col("length") - level)
                .join(ends, ["doc_id", "second"])
                .select("doc_id", "line", "length", F.xxhash64("name", "other", "length").alias("name")))
        if level > 1:  # no length lies between 1 and 2
            short = short.unionByName(_repeated(wide).where("later").select("doc_id", "line", "length"))
        found = short if found is None else found.unionByName(short)
        follows = named.select("doc_id", (F.col("line") - level).alias("line"), F.col("name").alias("other"))
        named = named.join(follows, ["doc_id", "line"]).select("doc_id", "line", F.xxhash64("name", "other").alias("name"))
        level *= 2
    if found is None:
        return rows.where("false").select("doc_id", "line")
    last = F.col("line") + F.col("length") - 1
    return found.select("doc_id", F.explode(F.sequence("line", last)).alias("line")).distinct()


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``docs`` without repeated runs of lines, and with ``n_lines`` and ``n_removed`` (existing ones are replaced).

    The first copy in the order of ``doc_id`` and line stays.  Runs of fewer than ``least_words`` words and fewer
    than ``least_characters`` characters (white space aside) stay everywhere, so that single words and other short lines
    that recur by chance are safe, while short sentences and long lines without blanks are not.  Lines are equal if they are equal in every character.  Null and
    empty texts have one empty line and stay as they are.  Ids must be unique and not null.
    """
    gone = repeated_lines(docs, least_words, least_characters).groupBy("doc_id").agg(F.collect_list("line").alias("gone_lines"))

    # Not deterministic for the optimizer, which would else cut every text again for a filter on what is left of it, in a
    # second Python worker beside the first.
    @F.arrow_udf("string")
    def kept_text(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for text, lines in zip(texts.to_pylist(), gone.to_pylist()):
            if lines:
                lines = set(lines)
                text = "\n".join([line for i, line in enumerate(text.split("\n")) if i not in lines])
            out.append(text)
        return pa.array(out, pa.string())

    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long")
    # A merge join at every size: the line lists grow with the texts, so they are never broadcast.
    return (docs.drop("n_lines", "n_removed").join(stored(gone, "gone-lines").hint("merge"), "doc_id", "left")
            .withColumn("n_lines", lines)
            .withColumn("n_removed", F.coalesce(F.size("gone_lines"), F.lit(0)).cast("long"))
            .withColumn("text", kept_text.asNondeterministic()("text", "gone_lines")).drop("gone_lines"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without the runs of lines that occurred before: ``doc_id, n_lines, n_removed, text``."""
    return without_repeats(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", "text")
