"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A learned rotation turns every vector into balanced bits.  The bits are cut into short keys, one table for each; vectors
that agree in a key of any table are compared by the cosine of the original vectors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.llm.components import components, local_components
from stockchain.llm.corpus import stored
from stockchain.sources.parquet import read_table

BITS = 64
BLOCK = 1024
BUCKET = 32
TRAINING_VECTORS = 10_000


def table_plan(vectors: int, bits: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a key and number of tables: about ``BUCKET`` vectors share a key, and a pair exactly at ``cosine``
    meets in some table with probability ``recall`` (closer pairs with a higher one)."""
    size = min(bits, max(4, round(math.log2(max(vectors, 1) / BUCKET + 1))))
    agree = (1 - math.acos(cosine) / math.pi) ** size
    return size, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def learn_rotations(sample: np.ndarray, number: int) -> np.ndarray:
    """``number`` projections (side by side) from unit vectors.

    The vectors are not centred: around a common mean, near vectors lie at wider angles than their cosine says, and the
    planned tables would miss them.  Each projection is the principal axes turned so that the signs lose as little as possible; the searches start from
    different random turns, so that their bits err on different pairs.
    """
    axes = np.linalg.svd(sample, full_matrices=False)[2][:BITS].T
    reduced, found = sample @ axes, []
    for start in range(number):
        turn = np.linalg.qr(np.random.default_rng(start).normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(30):
            left, _, right = np.linalg.svd(np.where(reduced @ turn >= 0, 1.0, -1.0).T @ reduced)
            turn = (left @ right).T
        found.append(axes @ turn)
    return np.hstack(found)


def unit_vectors(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one in double precision, and which rows have one: a null vector, one of another number of
    dimensions, zero, or with a null or non-finite component has none."""
    out, good = np.zeros((len(column), dimensions)), np.zeros(len(column), dtype=bool)
    for i, row in enumerate(column):
        if row.is_valid and len(row.values) == dimensions and not row.values.null_count:
            out[i] = row.values.to_numpy(zero_copy_only=False)
    with np.errstate(all="ignore"):
        largest = np.abs(out).max(axis=1, keepdims=True, initial=0)
        good = (np.isfinite(largest) & (largest > 0))[:, 0]
        out = np.where(good[:, None], out / largest, 0)
        out /= np.where(good, np.linalg.norm(out, axis=1), 1)[:, None]
    return out, good


def _coded(projections: np.ndarray, size: int, tables: int):
    dimensions = len(projections)
    used = min(BITS, dimensions) // size * size
    weights = 1 << np.arange(size, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, good = unit_vectors(batch.column("embedding"), dimensions)
            batch, vectors = batch.filter(pa.array(good)), vectors[good]
            bits = (vectors @ projections >= 0).reshape(len(vectors), -1, min(BITS, dimensions))
            keys = bits[:, :, :used].reshape(len(vectors), -1, size) @ weights
            names = [hashlib.blake2b((v + 0.0).tobytes(), digest_size=16).digest() for v in vectors]
            yield pa.record_batch([batch.column("vec_id"), batch.column("embedding"), pa.array(names, pa.binary()),
                                   pa.array(list(keys[:, :tables]), pa.list_(pa.int64()))],
                                  names=["vec_id", "embedding", "name", "keys"])
    return run


def _compared(cosine: float, dimensions: int):
    """Links in every cell: how many each vector has that no earlier table shows, and the smallest id it reaches."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell").combine_chunks()
        cells, ids = table.column("cell").to_numpy(), table.column("vec_id").to_numpy()
        cuts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1, append=cells[-1] + 1))
        vectors, _ = unit_vectors(table.column("embedding").chunk(0), dimensions)
        keys = np.array(table.column("keys").to_pylist(), dtype=np.int64)
        weight, side = table.column("copies").to_numpy(), table.column("side").to_numpy()
        number, cross = table.column("number").to_numpy(), table.column("crossed").to_numpy()
        counts, low_ids = np.zeros(len(ids), dtype=np.int64), ids.copy()
        for low, high in zip(cuts[:-1], cuts[1:]):
            part = slice(low, high)
            linked = vectors[part] @ vectors[part].T >= cosine
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            low_ids[part] = local_components(linked, ids[part])
            if cross[low]:
                linked &= side[part, None] != side[None, part]
            for earlier in keys[part, :number[low]].T:
                linked &= earlier[:, None] != earlier[None, :]
            counts[part] = linked @ weight[part]
        keep = (counts > 0) | (low_ids != ids)
        return pa.table({"vec_id": ids[keep], "links": counts[keep], "low": low_ids[keep]})
    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.95) -> DataFrame:
    """Links between vectors of at least ``cosine``: ``vec_id, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id reachable and ``kept``
    marks that vector.  A vector that is null, zero, or holds a null or non-finite component links with nothing.  Vectors
    link with those of as many dimensions: each number of dimensions is searched on its own.  Ids must be unique and not null.

    The rotations are learned from ``TRAINING_VECTORS`` vectors at most; every vector is indexed.  ``recall`` is the
    planned share of found pairs among those exactly at the threshold.  Equal vectors are compared once.  A bucket of
    over ``BLOCK`` vectors is cut into blocks and each two blocks are compared in a task of their own.
    """
    rows = vectors.select("vec_id", "embedding")
    lengths = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("d")).count().where("count > 1").collect()
    known = [_linked_vectors(rows.where(F.size("embedding") == r["d"]), r["d"], r["count"], cosine, recall)
             for r in lengths]
    if not known:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    return (rows.select("vec_id").join(reduce(DataFrame.unionByName, known), "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _linked_vectors(rows: DataFrame, dimensions: int, number: int, cosine: float, recall: float) -> DataFrame:
    """``vec_id, links, component`` of the ``number`` vectors of one length that can link at all."""
    sample = (rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS)
              .select("embedding").toArrow().column(0))
    sample, good = unit_vectors(sample, dimensions)
    size, tables = table_plan(number, min(BITS, dimensions), cosine, recall)
    turns = math.ceil(tables / (min(BITS, dimensions) // size))
    projections = learn_rotations(sample[good] if good.any() else np.eye(dimensions), turns)

    kind = dict(rows.dtypes)["embedding"]
    coded = stored(rows.mapInArrow(
        _coded(projections, size, tables),
        f"vec_id long, embedding {kind}, name binary, keys array<long>"), "codes")
    classes = stored(coded.groupBy("name").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "classes")
    firsts = coded.drop("name").join(classes.select(F.col("first_id").alias("vec_id"), "copies"), "vec_id")
    placed = firsts.select("*", F.posexplode("keys").alias("number", "key"))
    crowded = (placed.groupBy("number", "key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1"))
    placed = (placed.join(crowded, ["number", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("side", F.pmod(F.xxhash64("vec_id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    cells = placed.select("vec_id", "embedding", "keys", "copies", "number", "side",
                          (F.col("side") != F.col("other")).alias("crossed"),
                          F.xxhash64("number", "key", F.least("side", "other"), F.greatest("side", "other")).alias("cell"))
    bins = F.pmod(F.col("cell"), F.lit(number * tables // 4000 + 1)).alias("bin")
    found = stored(cells.select("*", bins).groupBy("bin").applyInArrow(
        _compared(cosine, dimensions), "vec_id long, links long, low long"), "vector-links")

    reached = components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    counts = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    classes = (classes.join(counts, "first_id", "left")
               .join(reached.withColumnRenamed("id", "first_id"), "first_id", "left")
               .select("name", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                       F.coalesce("component", "first_id").alias("component")))
    return coded.select("vec_id", "name").join(classes, "name").drop("name")


def embedding_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of the whole ``embeddings`` table at a cosine of 0.9."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
