"""Near-duplicate documents by circulant MinHash.

Two permutations make the whole signature: the first scatters a document's word shingles over a ring of 2^32 places, the
second ranks the places, and coordinate ``k`` is the lowest rank after the ring is turned by ``k`` places.  Documents that
agree in a band of coordinates are candidates; whether two are linked is decided on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.llm.components import components, local_components
from stockchain.llm.corpus import documents, stored
from stockchain.llm.shingles import WordNumbers, mixed, shingle_set

BANDS, BAND_ROWS = 24, 5
BLOCK = 512
PIVOTS = 8
CHUNK = 1 << 16
ID_BITS = 24


def ring_ranks(places: np.ndarray) -> np.ndarray:
    """The second permutation: the rank of each place of the ring, a bijection on 32-bit numbers."""
    x = places * np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0xC2B2AE35)
    return x


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS * BAND_ROWS`` coordinates for every set; no set may be empty."""
    out = np.full((len(sets), BANDS * BAND_ROWS), 0xFFFFFFFF, dtype=np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets])
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for low in range(0, len(shingles), CHUNK):
        places = (mixed(shingles[low:low + CHUNK]) >> np.uint64(32)).astype(np.uint32)
        first, last = np.searchsorted(starts, (low, low + len(places) - 1), side="right") - 1
        cuts = np.maximum(starts[first:last + 1] - low, 0)
        part = out[first:last + 1]
        for k in range(out.shape[1]):
            np.minimum(part[:, k], np.minimum.reduceat(ring_ranks(places + np.uint32(k)), cuts), out=part[:, k])
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for every band of every signature."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS)).copy()
    rows = signature.reshape(len(signature), BANDS, BAND_ROWS)
    for i in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return keys.view(np.int64)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                sets = [shingle_set(numbers.of(t.as_py()), size) for t in part.column("text")]
                filled = [i for i, s in enumerate(sets) if len(s)]
                bands: list = [None] * len(sets)
                for i, keys in zip(filled, band_keys(signatures([sets[i] for i in filled]))):
                    bands[i] = keys
                names = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.record_batch([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                      names=["doc_id", "n_shingles", "set_id", "bands"])
    return run


def id_bits(ids: np.ndarray) -> np.ndarray:
    """The bit of an id in a map of ``2^ID_BITS`` bits."""
    return (mixed(ids.astype(np.uint64)) >> np.uint64(64 - ID_BITS)).astype(np.int64)


def _bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the map that hold a bit of these ids, one value for each bit."""
    for batch in batches:
        bits = np.unique(id_bits(batch.column("id").to_numpy()))
        yield pa.record_batch([pa.array(bits >> 6), pa.array(np.int64(1) << (bits & 63))], names=["word", "bit"])


def id_map(ids: DataFrame) -> np.ndarray:
    """A map of fixed size with the bits of all ids of the column ``id``; others may share a bit."""
    words = ids.mapInArrow(_bitmap, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits"))
    out = np.zeros(1 << ID_BITS - 6, dtype=np.int64)
    found = words.toArrow()
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return out


def _sets(size: int, wanted: Broadcast):
    """Shingle sets of the documents whose id may be wanted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            bits = id_bits(batch.column("doc_id").to_numpy())
            batch = batch.filter(pa.array((wanted.value[bits >> 6] >> (bits & 63) & 1).astype(bool)))
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                sets = [shingle_set(numbers.of(t.as_py()), size).tobytes() for t in part.column("text")]
                yield pa.record_batch([part.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])
    return run


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two sets."""
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count > 1
    keep = shared[column]
    row, column = row[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        holds = np.zeros((len(sets), 4096), dtype=np.float32)
        holds[row[a:b], column[a:b] - low] = 1
        common += holds @ holds.T
    return common


def _linked(percent: int):
    """Links inside every cell of a table, as one row for each member that reaches a smaller id."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cells, ids = table.column("cell").to_numpy(), table.column("doc_id").to_numpy()
        cuts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1, append=cells[-1] + 1))
        found = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            if high - low < 2:
                continue
            sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in table.column("shingles").slice(low, high - low)]
            common, sizes = intersections(sets), np.array([len(s) for s in sets], dtype=float)
            linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
            found.append((ids[low:high], local_components(linked, ids[low:high])))
        a, b = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
        return pa.table({"a": a[a != b], "b": b[a != b]})
    return run


def _links_in_cells(members: DataFrame, percent: int) -> DataFrame:
    """Links between the rows ``cell, doc_id, shingles`` of each cell; cells are bounded, many share one task."""
    bins = F.pmod(F.xxhash64("cell"), F.lit(members.count() // 250 + 1))
    return members.withColumn("bin", bins).groupBy("bin").applyInArrow(_linked(percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of near-equal texts: ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their sets of ``shingle_words``-word shingles have at least ``percent`` hundredths of
    their union in common; ``component_id`` is the smallest id reachable over links and ``kept`` marks that document.
    A document with fewer words has its whole sequence as its one shingle; a null, empty or blank text has none and is
    linked with nothing.  Ids must be unique and not null; columns other than ``doc_id`` and ``text`` are ignored.

    Equal sets are one class from the start.  Candidates form clusters over shared bands, and each cluster is compared on
    full sets in blocks of ``BLOCK`` members, every block together with the cluster's ``PIVOTS`` first members.  In a
    cluster of several blocks, the members that did not reach its largest component are then compared with all others.
    """
    sketches = stored(docs.select("doc_id", "text").mapInArrow(
        _sketches(shingle_words), "doc_id long, n_shingles long, set_id binary, bands array<long>"), "sketches")
    classes = stored(sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id")),
                     "classes")
    keys = (sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
            .select("doc_id", F.explode("bands").alias("band")))
    buckets = keys.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = components(keys.join(buckets, "band").select(F.col("doc_id").alias("a"), "b"))
    clusters = stored(clusters, "clusters")
    wanted = docs.sparkSession.sparkContext.broadcast(id_map(clusters))
    sets = stored(docs.select("doc_id", "text").mapInArrow(_sets(shingle_words, wanted), "doc_id long, shingles binary")
                  .join(clusters.select(F.col("id").alias("doc_id"), F.col("component").alias("cluster")), "doc_id"), "sets")

    sizes = sets.groupBy("cluster").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"),
        F.array(*(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(PIVOTS))).alias("pivots"))
    members = sets.join(sizes.drop("pivots"), "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    pivots = (sizes.where("blocks > 1").select("cluster", "blocks", F.explode(F.array_distinct("pivots")).alias("doc_id"))
              .select("cluster", "doc_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
              .join(sets.drop("cluster"), "doc_id"))
    columns = [F.xxhash64("cluster", "block").alias("cell"), "doc_id", "shingles"]
    links = stored(_links_in_cells(members.select(*columns).unionByName(pivots.select(*columns)), percent), "links")

    reached = components(links)
    large = stored(members.where("blocks > 1").join(reached.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                   .withColumn("component", F.coalesce("component", "doc_id")), "large")
    main = (large.groupBy("cluster", "component").count()
            .groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    rest = large.join(main, "cluster").where("component <> main")
    parts = rest.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    rest = (rest.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    others = large.join(parts, "cluster").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns[0] = F.xxhash64("cluster", "block", "part").alias("cell")
    more = _links_in_cells(rest.select(*columns).unionByName(others.select(*columns)), percent)

    found = components(links.unionByName(more)).select(F.col("id").alias("first_id"), "component")
    classes = classes.join(found, "first_id", "left").select("set_id", F.coalesce("component", "first_id").alias("class"))
    return (sketches.drop("bands").join(classes, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table on 3-word shingles at a similarity of 0.85."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=3, percent=85)
