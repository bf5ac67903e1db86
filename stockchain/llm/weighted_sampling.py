"""Document fingerprints by consistent weighted sampling.

Each word of a text weighs as often as it occurs.  Every sample picks one word and a level of its weight, driven by gamma
variates that belong to the word and not to the text, so that two texts pick the same sample with a chance equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.

Everything runs in Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockchain.llm.corpus import documents, stored

SAMPLES = 64


def uniforms(k: int, part: int) -> tuple[Column, Column]:
    """Two numbers from (0, 1) that belong to a term and sample ``k``: the halves of one hash."""
    drawn = F.xxhash64("term", F.lit(k * 3 + part))
    return ((F.shiftrightunsigned(drawn, 32) + F.lit(0.5)) / float(2**32),
            (drawn.bitwiseAND(0xFFFFFFFF) + F.lit(0.5)) / float(2**32))


def sample(k: int) -> Column:
    """Sample ``k`` of one weighted term: its rank in the upper half of a long, term and level in the lower.

    With ``r`` and ``c`` from gamma(2, 1) and ``shift`` from (0, 1), the level is ``t = floor(ln w / r + shift)`` and the
    rank follows ``ln a = ln c - r (t - shift + 1)``; the least rank of a text is its sample.
    """
    (a, b), (c, d), (shift, _) = (uniforms(k, part) for part in range(3))
    r, ln_c = -F.log(a * b), F.log(-F.log(c * d))
    level = F.floor(F.col("ln_weight") / r + shift)
    rank = F.floor((ln_c - r * (level - shift + 1) + 256) * float(1 << 22))
    return F.shiftleft(rank, 32).bitwiseOR(F.col("term").bitwiseXOR(level).bitwiseAND(0xFFFFFFFF))


def sampled(name: str) -> Column:
    """The ``SAMPLES`` least ranks in columns ``<name>0, <name>1, ...`` as an array of the numbers that they carry."""
    return F.array(*((F.col(f"{name}{k}").bitwiseAND(0xFFFFFFFF) - 2**31).cast("int") for k in range(SAMPLES)))


def terms(text: Column) -> Column:
    """The words of a text, cut at white space; a null text is treated as empty."""
    return F.split(F.coalesce(text, F.lit("")), r"\s+")


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``samples``, an array of ``SAMPLES`` numbers, for every row of ``texts``.

    Words are cut at white space and known by their 64-bit hash, from which their variates are derived.  A null text is
    treated as empty, and empty texts share one fingerprint.  Rows that are equal in ``keys`` are read as one text.  If
    ``texts`` is already partitioned by some of the keys, nothing is shuffled.
    """
    words = texts.select(*keys, F.explode(terms(F.col(text))).alias("word"))
    weights = words.select(*keys, F.xxhash64("word").alias("term")).groupBy(*keys, "term").agg(
        F.log(F.count("*")).alias("ln_weight"))
    least = weights.groupBy(*keys).agg(*(F.min(sample(k)).alias(f"s{k}") for k in range(SAMPLES)))
    return least.select(*keys, sampled("s").alias("samples"))


def version_fingerprints(texts: DataFrame, keys: list[str], text: str, other: str) -> DataFrame:
    """``keys``, ``samples`` and ``other_samples``: the ``fingerprints`` of two versions of each text.

    A word that occurs equally often in both versions is sampled once for both, so versions that differ little cost little
    more than one text.
    """
    versions = texts.select(*keys, F.explode(F.array(*(
        F.struct(F.lit(i).alias("version"), F.col(name).alias("text")) for i, name in ((1, text), (2, other))))).alias("v"))
    words = versions.select(*keys, "v.version", F.explode(terms(F.col("v.text"))).alias("word"))
    counts = words.select(*keys, "version", F.xxhash64("word").alias("term")).groupBy(*keys, "term").agg(
        F.count_if(F.col("version") == 1).alias("n"), F.count_if(F.col("version") == 2).alias("m"))
    # ``held_by``: 1 or 2 for the weight of a word in one version, 3 for a weight that both share.
    weights = counts.select(*keys, "term", F.explode(F.array(
        F.struct(F.col("n").alias("weight"), F.when(F.col("n") == F.col("m"), 3).otherwise(1).alias("held_by")),
        F.struct(F.when(F.col("n") == F.col("m"), 0).otherwise(F.col("m")).alias("weight"), F.lit(2).alias("held_by")),
    )).alias("w")).where("w.weight > 0").select(*keys, "term", "w.held_by", F.log("w.weight").alias("ln_weight"))
    least = weights.groupBy(*keys, "held_by").agg(*(F.min(sample(k)).alias(f"s{k}") for k in range(SAMPLES)))
    both = least.groupBy(*keys).agg(*(
        F.min(F.when(F.col("held_by") != absent, F.col(f"s{k}"))).alias(f"{name}{k}")
        for name, absent in (("a", 2), ("b", 1)) for k in range(SAMPLES)))
    return both.select(*keys, sampled("a").alias("samples"), sampled("b").alias("other_samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity of two texts."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / SAMPLES


def readable(samples: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each sample."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x.cast("long") + 2**31), 8, "0")), ""))


def with_next(docs: DataFrame) -> DataFrame:
    """``range_id, doc_id, text, next_id, next_text`` in ascending ``doc_id``; after the last comes the first.

    The ids are cut into ranges of about equal counts, each range is ordered on its own, and its last row gets the first
    row of the next range, so no task sees the whole order.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    above = F.filter(F.array(*(F.lit(int(c)) for c in cuts)).cast("array<long>"), lambda c: c <= F.col("doc_id"))
    rows = docs.select(F.size(above).alias("range_id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))

    order = Window.partitionBy("range_id").orderBy("doc_id")
    # With a stated number, adaptive execution does not merge ranges into large tasks: it sees the size of the texts, but
    # counting their words takes many times as much memory.
    spread = rows.repartition(ranges, "range_id")
    firsts = rows.groupBy("range_id").agg(F.min("doc_id").alias("first_id"))
    over = Window.orderBy("range_id")
    follows = firsts.select("range_id", F.coalesce(F.lead("first_id").over(over), F.min("first_id").over(
        over.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("first_id"))
    # One id for each range, so the side to broadcast is bounded and the texts stay where they are.
    follows = rows.select(F.col("doc_id").alias("first_id"), F.col("text").alias("first_text")).join(
        F.broadcast(follows), "first_id")
    led = spread.select("*", F.lead("doc_id").over(order).alias("next_id"), F.lead("text").over(order).alias("next_text"))
    return led.join(follows, "range_id", "left").select(
        "range_id", "doc_id", "text", F.coalesce("next_id", "first_id").alias("next_id"),
        F.coalesce("next_text", "first_text").alias("next_text"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of an edited copy of each, with their likeness.

    The edited copy ends in the beginning of the next document: its last quarter of characters is replaced.
    """
    cut = F.floor(F.length("text") / 4).cast("int")
    pairs = with_next(documents(spark, tables_dir)).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut)))
    marks = version_fingerprints(pairs, ["range_id", "doc_id"], "text", "edited").drop("range_id")
    facts = pairs.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_sha256"))
    # Written together, so that both read the texts from one shuffle.
    found = stored(marks.unionByName(facts, allowMissingColumns=True), "marks")
    marks = found.where("samples is not null").select("doc_id", "samples", "other_samples")
    facts = found.where("samples is null").select("doc_id", "next_id", "n_chars", "edited_sha256")
    return (facts.join(marks, "doc_id")
            .join(marks.select(F.col("doc_id").alias("next_id"), F.col("samples").alias("next_samples")), "next_id")
            .select("doc_id", "n_chars", "edited_sha256", readable(F.col("samples")).alias("fingerprint"),
                    readable(F.col("other_samples")).alias("edited_fingerprint"),
                    likeness(F.col("samples"), F.col("other_samples")).alias("near_edited"),
                    likeness(F.col("samples"), F.col("next_samples")).alias("near_next")))
