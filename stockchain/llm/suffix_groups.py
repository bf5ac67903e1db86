"""Removal of long byte strings that occur more than once, by grouped suffix sorting.

Two equal strings of ``LENGTH`` bytes hold the same ``ANCHOR``-byte string with the least hash, so copies are looked for
only around equal anchors.  The surroundings of equal anchors are cut where any two of them part, which turns each into a
short sequence of symbols.  A suffix array over these sequences, built by linear grouping, then gives the longest match of
every suffix, and with it the bytes that are covered by a repeated string.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.llm.corpus import documents, stored
from stockchain.llm.shingles import mixed

LENGTH, ANCHOR = 400, 200
SIDE = LENGTH - ANCHOR
#: Up to so many different surroundings of one anchor are sorted; up to ``CROWD`` are compared in one task.
MANY, CROWD = 24, 1000
#: Beyond that, strings are first compared by so many neighbouring starts at once.
STEP = 21
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in ascending order; its last symbol must be its only least one.

    First, suffixes are grouped by their longest Lyndon prefix: groups are taken in descending order, and each suffix
    that the previous-smaller pointers of a group reach moves up behind its own group, the further the more pointers reach
    it.  Then the order inside the groups follows from one pass over the array.  Every suffix moves once per pointer, so
    both passes are linear.
    """
    size = len(text)
    order = sorted(set(text))
    members: dict[int, set[int]] = {}
    starts, ends, group = {}, {}, [0] * size
    by_symbol = defaultdict(list)
    for i, symbol in enumerate(text):
        by_symbol[symbol].append(i)
    at = 0
    for symbol in order:
        members[at] = set(by_symbol[symbol])
        for i in by_symbol[symbol]:
            group[i] = at
        starts[at + len(by_symbol[symbol])] = at
        ends[at] = at = at + len(by_symbol[symbol])
    previous = [-1] * size
    while at:
        start, reached = starts[at], defaultdict(int)
        for i in sorted(members[start]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                reached[j] += 1
        by_count = defaultdict(lambda: defaultdict(list))
        for j, count in reached.items():
            by_count[count][group[j]].append(j)
        for count in sorted(by_count, reverse=True):
            for old, moved in by_count[count].items():
                if len(moved) == len(members[old]):
                    continue
                end = ends[old]
                new = end - len(moved)
                members[old].difference_update(moved)
                members[new] = set(moved)
                for j in moved:
                    group[j] = new
                starts[end], ends[new], starts[new], ends[old] = new, end, old, new
        at = start
    found, free, placed = [size - 1] * size, dict.fromkeys(members, 0), [False] * size
    placed[size - 1], free[group[size - 1]] = True, 1
    for rank in range(size):
        i = found[rank] - 1
        while i >= 0 and not placed[i]:
            found[group[i] + free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = True
            i = previous[i]
    return found


def common_prefixes(text: Sequence[int], suffixes: list[int]) -> list[int]:
    """Symbols that each suffix shares with the one before it in the array."""
    rank, shared, same = [0] * len(text), [0] * len(text), 0
    for r, i in enumerate(suffixes):
        rank[i] = r
    for i, r in enumerate(rank):
        if r:
            j = suffixes[r - 1]
            while text[i + same] == text[j + same]:
                same += 1
            shared[r] = same
            same = max(same - 1, 0)
        else:
            same = 0
    return shared


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    return size - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8


def parting_points(strings: list[bytes]) -> list[int]:
    """Every length at which two of the strings part, ascending."""
    ranked = sorted(strings)
    return sorted({shared_bytes(a, b) for a, b in zip(ranked, ranked[1:])})


def matches(before: list[bytes], after: list[bytes]) -> list[list[tuple[int, int]]]:
    """For each surrounding of one anchor, the stretches (from the anchor's start) that repeat in another one.

    ``before`` holds the bytes in front of the anchor backwards, ``after`` those behind it.
    """
    points = sorted({-n for n in parting_points(before)} | {0}) + sorted({ANCHOR + n for n in parting_points(after)}
                                                                         | {ANCHOR})
    text, places, symbols = [], [], {}
    for k, (left, right) in enumerate(zip(before, after)):
        inside = [p for p in points if -len(left) <= p <= ANCHOR + len(right)]
        for i, (low, high) in enumerate(zip(inside, inside[1:])):
            piece = left[-high:-low] if high <= 0 else b"" if high <= ANCHOR else right[low - ANCHOR:high - ANCHOR]
            text.append(symbols.setdefault((low, high, piece), len(symbols) + len(before) + 1))
            places.append((k, i, inside))
        text.append(k + 1)
        places.append(None)
    text.append(0)
    suffixes = suffix_array(text)
    shared, found = common_prefixes(text, suffixes) + [0], [[] for _ in before]
    for r, i in enumerate(suffixes[:len(text)]):
        if i < len(places) and places[i] is not None:
            k, first, inside = places[i]
            low, high = inside[first], inside[first + max(shared[r], shared[r + 1])]
            if high - low >= LENGTH:
                found[k].append((low, high))
    return found


def string_names(anchor: np.ndarray, before: list[bytes], after: list[bytes], ahead: np.ndarray,
                 behind: np.ndarray) -> np.ndarray:
    """Hashes of the strings from ``ahead`` bytes in front of each anchor to ``behind`` bytes after it, in one column for
    each pair of these; 0 where a string would leave the text."""
    def sums(sides: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join([side.ljust(SIDE, b"\0") for side in sides]), dtype=np.uint8).reshape(-1, SIDE)
        total = np.zeros((len(sides), SIDE + 1), dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, SIDE), axis=1, out=total[:, 1:])
        return total, np.array([len(side) for side in sides])[:, None]

    (left, most_ahead), (right, most_behind) = sums(before), sums(after)
    names = mixed(mixed(left[:, ahead]) + right[:, behind] + anchor.view(np.uint64)[:, None])
    return np.where((most_ahead >= ahead) & (most_behind >= behind), names, np.uint64(0)).view(np.int64)


def window_names(anchor: np.ndarray, before: list[bytes], after: list[bytes]) -> np.ndarray:
    """``string_names`` of the strings of ``LENGTH`` bytes, by how far each begins ahead of its anchor."""
    distance = np.arange(SIDE + 1)
    return string_names(anchor, before, after, distance, SIDE - distance)


def many_matches(anchor: np.ndarray, before: list[bytes], after: list[bytes]) -> list[list[tuple[int, int]]]:
    """As ``matches``, for several anchors at once and by equal strings at each distance; for very many surroundings.

    All strings around an anchor hold it, so the repeated ones cover a single stretch.
    """
    names = window_names(anchor, before, after)
    least, most = np.full(len(names), SIDE + 1), np.full(len(names), -1)
    for distance in range(SIDE + 1):
        _, place, count = np.unique(names[:, distance], return_inverse=True, return_counts=True)
        again = (count[place] > 1) & (names[:, distance] != 0)
        least[again & (most < 0)] = distance
        most[again] = distance
    return [[(-m, LENGTH - n)] if m >= 0 else [] for n, m in zip(least.tolist(), most.tolist())]


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or largest of each ``width`` values in a row."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, values[-1])
    padded[:len(values)] = values
    padded = padded.reshape(rows, width)
    ahead, back = best.accumulate(padded, axis=1).ravel(), best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:len(values) - width + 1], ahead[width - 1:len(values)])


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of the anchors of all strings of ``LENGTH`` bytes, and hashes of their surroundings."""
    size = len(data)
    up, down = powers(BASE, size + 1), powers(pow(BASE, -1, 1 << 64), size + 1)
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)] * up[:-1], out=total[1:])
    grams = mixed((total[ANCHOR:] - total[:-ANCHOR]) * down[:size + 1 - ANCHOR])
    least = sliding(grams, SIDE + 1, np.minimum)
    edge = np.zeros(SIDE, dtype=np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), SIDE + 1, np.maximum) == grams)
    low, high = np.maximum(at - SIDE, 0), np.minimum(at + LENGTH, size)
    around = mixed((total[high] - total[low]) * down[low] + mixed(((at - low) * 1024 + high - at).astype(np.uint64)))
    return at, grams[at].view(np.int64), around.view(np.int64)


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            data = (text.as_py() or "").encode()
            if len(data) >= LENGTH:
                at, anchor, around = anchors(data)
                yield pa.record_batch([pa.array(np.full(len(at), doc_id)), pa.array(at), pa.array(anchor),
                                       pa.array(around)], names=["doc_id", "at", "anchor", "around"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 100):
            rows = [(w["anchor"], w["around"], w["kinds"], data[max(w["at"] - SIDE, 0):w["at"]][::-1],
                     data[w["at"] + ANCHOR:w["at"] + LENGTH])
                    for text, wanted in zip(batch.column("text")[low:low + 100], batch.column("wanted")[low:low + 100])
                    for data in [text.as_py().encode()] for w in wanted.as_py()]
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.binary() if i > 2 else pa.int64()) for i in range(5)],
                                  names=["anchor", "around", "kinds", "before", "after"])


def _matched(table: pa.Table) -> pa.Table:
    table = table.sort_by([("anchor", "ascending"), ("around", "ascending")])
    anchor, around = table.column("anchor").to_numpy(), table.column("around").to_pylist()
    before, after = table.column("before").to_pylist(), table.column("after").to_pylist()
    found: list[list[tuple[int, int]]] = [[] for _ in around]
    cuts = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1], append=~anchor[-1:])).tolist()
    for a, b in zip(cuts, cuts[1:]):
        if 1 < b - a <= MANY:
            found[a:b] = matches(before[a:b], after[a:b])
    many = [i for a, b in zip(cuts, cuts[1:]) if b - a > MANY for i in range(a, b)]
    if many:
        for i, spans in zip(many, many_matches(anchor[many], [before[i] for i in many], [after[i] for i in many])):
            found[i] = spans
    rows = [(int(anchor[i]), around[i], low, high) for i, spans in enumerate(found) for low, high in spans]
    return pa.table({name: pa.array([r[i] for r in rows], pa.int64())
                     for i, name in enumerate(("anchor", "around", "low", "high"))})


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each ``STEP`` distances that strings of ``LENGTH`` bytes begin ahead of an anchor: ``inner`` names what all
    these strings share, ``outer`` the stretch that they cover together."""
    first = np.arange(0, SIDE + 1, STEP)
    last = np.minimum(first + STEP - 1, SIDE)
    for batch in batches:
        for low in range(0, len(batch), 5000):
            part = batch.slice(low, 5000)
            sides = (part.column("anchor").to_numpy(), part.column("before").to_pylist(), part.column("after").to_pylist())
            inner, outer = string_names(*sides, first, SIDE - last), string_names(*sides, last, SIDE - first)
            around = part.column("around").to_numpy()
            alone = mixed(around.view(np.uint64)[:, None] + first.astype(np.uint64)).view(np.int64)
            row, column = np.nonzero(inner)
            yield pa.record_batch([pa.array(around[row]), pa.array(first[column]), pa.array(inner[row, column]),
                                   pa.array(np.where(outer, outer, alone)[row, column])],
                                  names=["around", "first", "inner", "outer"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every string of ``LENGTH`` bytes around each anchor that begins in one of the ranges ``firsts``."""
    for batch in batches:
        for low in range(0, len(batch), 500):
            part = batch.slice(low, 500)
            names = window_names(part.column("anchor").to_numpy(), part.column("before").to_pylist(),
                                 part.column("after").to_pylist())
            asked = np.zeros(names.shape, dtype=bool)
            for i, firsts in enumerate(part.column("firsts").to_pylist()):
                for first in firsts:
                    asked[i, first:first + STEP] = True
            row, distance = np.nonzero(asked & (names != 0))
            yield pa.record_batch([part.column("around").take(pa.array(row)), pa.array(distance),
                                   pa.array(names[row, distance])], names=["around", "distance", "name"])


def _crowded_spans(around: DataFrame) -> DataFrame:
    """As ``_matched`` for anchors with more surroundings than one task should hold: strings are counted in shuffles.

    Where the whole stretch of a range occurs again, so do all its strings.  Only where no more than its inside does are
    the single strings looked at, once for each different stretch.
    """
    ranges = stored(around.mapInArrow(_ranges, "around long, first long, inner long, outer long"), "ranges")
    stretches = stored(ranges.groupBy("outer").agg(
        F.count("*").alias("n"), *(F.min(name).alias(name) for name in ("inner", "first", "around"))), "stretches")
    whole = ranges.select("around", "first", "outer").join(stretches.where("n > 1").select("outer"), "outer").select(
        "around", "first", F.least(F.col("first") + STEP - 1, F.lit(SIDE)).alias("last"))
    open_ranges = stretches.groupBy("inner").count().where("count > 1").select("inner")
    asked = (stretches.join(open_ranges, "inner").groupBy("around")
             .agg(F.collect_list("first").alias("firsts")))
    windows = stored(around.join(asked, "around").select("anchor", "around", "before", "after", "firsts").mapInArrow(
        _windows, "around long, distance long, name long"), "windows")
    again = windows.groupBy("name").count().where("count > 1").select("name")
    single = windows.join(again, "name").select("around", F.col("distance").alias("first"), F.col("distance").alias("last"))
    spans = whole.unionByName(single).groupBy("around").agg(
        (-F.max("last")).alias("low"), (LENGTH - F.min("first")).alias("high"))
    return around.select("anchor", "around").join(spans, "around").select("anchor", "around", "low", "high")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, low, high``: byte stretches of at least ``LENGTH`` bytes that occur again somewhere; they may overlap."""
    found = stored(docs.select("doc_id", "text").mapInArrow(_anchored, "doc_id long, at long, anchor long, around long"),
                   "anchors")
    kinds = stored(found.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("at", "doc_id").alias("at")), "surroundings")
    several = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "shared-anchors")
    wanted = (kinds.join(several, "anchor").groupBy("doc_id")
              .agg(F.collect_list(F.struct("at", "anchor", "around", "kinds")).alias("wanted")))
    around = stored(docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        _surroundings, "anchor long, around long, kinds long, before binary, after binary"), "contexts")
    bins = F.pmod(F.xxhash64("anchor"), F.lit(around.count() // CROWD + 1))
    spans = around.where(F.col("kinds") <= CROWD).withColumn("bin", bins).groupBy("bin").applyInArrow(
        _matched, "anchor long, around long, low long, high long")
    spans = spans.unionByName(_crowded_spans(around.where(F.col("kinds") > CROWD)))
    whole = kinds.where("n > 1").select("anchor", "around", F.lit(-SIDE).cast("long").alias("low"),
                                        F.lit(LENGTH).cast("long").alias("high"))
    spans = stored(spans.unionByName(whole), "spans")
    return found.join(spans, ["anchor", "around"]).select(
        "doc_id", F.greatest(F.col("at") + F.col("low"), F.lit(0)).alias("low"), (F.col("at") + F.col("high")).alias("high"))


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document: its UTF-8 bytes without repeated strings.

    Each byte goes that is covered by a string of ``LENGTH`` bytes which also starts anywhere else, in the same document
    or another; no copy stays.  ``kept`` is binary, since a cut may fall inside a character.  Null texts are empty.  Ids
    must be unique and not null.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("low", "high"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part, rows = batch.slice(i, 500), []
                for text, found in zip(part.column("text"), part.column("spans").to_pylist()):
                    data = (text.as_py() or "").encode()
                    kept, end, runs = [], 0, 0
                    for span in found or ():
                        if span["low"] > end or not runs:
                            kept.append(data[end:span["low"]])
                            runs += 1
                        end = max(end, min(span["high"], len(data)))
                    left = b"".join(kept) + data[end:]
                    rows.append((len(data), len(data) - len(left), runs, left))
                yield pa.record_batch([part.column("doc_id"), *(pa.array([r[k] for r in rows], kind) for k, kind in
                                                                enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                      names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each of the ``documents`` without repeated strings, as a SHA-256 of the kept bytes."""
    return without_repeated_bytes(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
