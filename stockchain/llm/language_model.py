"""Log-probabilities of whole texts under a word bigram model held in a log-frequency Bloom filter.

The filter stores a count as a row of memberships: a bigram seen ``c`` times is entered with the levels ``1`` to
``1 + floor(log2 c)``, and its count is read back by asking for one level after another.  Word counts are exact.

Both tables are cut into pages by the hash of their keys, so that their error rate does not depend on the size of the
corpus.  Pages go to the workers as broadcasts of at most ``PIECE_BYTES``; a worker holds one of them at a time and looks
up a whole block of texts in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.llm.corpus import documents, held_out, stored
from stockchain.llm.shingles import WordNumbers, mixed

#: A block of texts is looked up together; what is reckoned for each of its tokens is reckoned for so many at once.
BLOCK_TOKENS, SLICE_TOKENS = 2_000_000, 100_000
PIECE_BYTES = 16 << 20
PAGE_BITS = 1 << 20
BITS_PER_TOKEN = 6
PROBES = 4
END = np.uint64(0x9E3779B97F4A7C15)
PACKED = "page long, keys binary, counts binary"


class Totals(NamedTuple):
    """Tokens, distinct tokens and tokens seen once in the training texts."""

    tokens: int
    types: int
    once: int


def page_of(keys: np.ndarray, pages: int) -> np.ndarray:
    """The page of each hashed key; pages ascend with the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(pages)) >> np.uint64(32)


def emptied(parts: list[np.ndarray]) -> np.ndarray:
    """All parts in one array; the list is empty afterwards, so that a block is in memory once."""
    out = np.concatenate(parts)
    parts.clear()
    return out


def token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, hashed tokens and lengths of blocks of texts; every text ends in the token ``END``."""
    numbers, ids, parts, size = WordNumbers(), [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            parts.append(np.append(numbers.of(text.as_py()), END))
            size += len(parts[-1])
            if size >= BLOCK_TOKENS:
                lengths = np.array([len(p) for p in parts])
                yield ids, emptied(parts), lengths
                ids, size = [], 0
    if ids:
        lengths = np.array([len(p) for p in parts])
        yield ids, emptied(parts), lengths


def slices(lengths: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cuts texts of these lengths into groups of about ``most`` tokens: the first text of each and the one after it."""
    ends, low = np.cumsum(lengths), 0
    while low < len(ends):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + most, side="right")))
        yield low, high
        low = high


def bigrams(tokens: np.ndarray) -> np.ndarray:
    """A hash of every token and the one before it; the ``END`` of the text before stands before a text's first."""
    keys = np.empty_like(tokens)
    for low in range(0, len(tokens), SLICE_TOKENS):
        part = tokens[low:low + SLICE_TOKENS]
        before = np.append(tokens[low - 1] if low else END, part[:-1])
        keys[low:low + SLICE_TOKENS] = mixed(before * np.uint64(0xC2B2AE3D27D4EB4F) + part)
    return keys


def _counted(keys_of: Callable[[np.ndarray], np.ndarray], pages: int):
    """Counts of the keys of each block, packed by page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, _ in token_blocks(batches):
            keys = keys_of(keys)
            keys.sort()
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, counts = keys[starts], np.diff(starts, append=len(keys))
            page = page_of(keys, pages)
            starts = np.flatnonzero(np.diff(page, prepend=np.uint64(pages)))
            cuts = list(zip(starts, [*starts[1:], len(keys)]))
            yield pa.record_batch([pa.array(page[starts].astype(np.int64)),
                                   pa.array([keys[a:b].tobytes() for a, b in cuts], pa.binary()),
                                   pa.array([counts[a:b].tobytes() for a, b in cuts], pa.binary())],
                                  names=["page", "keys", "counts"])
    return run


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), dtype=np.uint64)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return table.column("page")[0].as_py(), keys[starts], np.add.reduceat(counts, starts)


def _word_page(table: pa.Table) -> pa.Table:
    page, keys, counts = _merged(table)
    return pa.table({"page": [page], "keys": [keys.tobytes()], "counts": [counts.tobytes()],
                     "tokens": [int(counts.sum())], "types": [len(keys)], "once": [int((counts == 1).sum())]})


def positions(keys: np.ndarray, level: np.ndarray | int) -> Iterator[np.ndarray]:
    """Bits that stand for a key at a level, within the key's page."""
    spread = mixed(keys + np.uint64(0x632BE59BD9B4E019) * np.asarray(level, dtype=np.uint64))
    step = (spread >> np.uint64(40)) | np.uint64(1)
    for i in range(PROBES):
        yield (spread + np.uint64(i) * step) & np.uint64(PAGE_BITS - 1)


def _filter_page(table: pa.Table) -> pa.Table:
    page, keys, counts = _merged(table)
    levels, bits = np.log2(counts).astype(np.int64) + 1, np.zeros(PAGE_BITS, dtype=bool)
    for level in range(1, levels.max() + 1):
        for at in positions(keys[levels >= level], level):
            bits[at] = True
    return pa.table({"page": [page], "keys": [np.packbits(bits, bitorder="little").tobytes()], "counts": [b""]})


def pieces(pages: DataFrame) -> list[Broadcast]:
    """Broadcasts of consecutive pages, ``(page numbers, keys, counts)`` each, of about ``PIECE_BYTES`` at most."""
    sent, rows, size = [], [], 0
    context = pages.sparkSession.sparkContext

    def send() -> None:
        sent.append(context.broadcast((np.array([r["page"] for r in rows]), b"".join(r["keys"] for r in rows),
                                       b"".join(r["counts"] for r in rows))))

    for row in pages.select("page", "keys", "counts").orderBy("page").toLocalIterator():
        if rows and size + len(row["keys"]) + len(row["counts"]) > PIECE_BYTES:
            send()
            rows, size = [], 0
        rows.append(row)
        size += len(row["keys"]) + len(row["counts"])
    if rows:
        send()
    return sent


def read_piece(piece: Broadcast) -> tuple[np.ndarray, bytes, bytes]:
    """A broadcast's value, without keeping it in the worker."""
    return piece.load_from_path(piece._path) if piece._path else piece.value


def word_counts(tokens: np.ndarray, vocabulary: list[Broadcast]) -> np.ndarray:
    """Exact training count of each token."""
    words = np.sort(tokens)
    words = words[np.append(True, words[1:] != words[:-1])]
    found = np.zeros(len(words), dtype=np.int64)
    for piece in vocabulary:
        _, keys, counts = read_piece(piece)
        keys, counts = np.frombuffer(keys, dtype=np.uint64), np.frombuffer(counts, dtype=np.int64)
        low, high = np.searchsorted(words, keys[0]), np.searchsorted(words, keys[-1], side="right")
        at = np.minimum(np.searchsorted(keys, words[low:high]), len(keys) - 1)
        found[low:high] = np.where(keys[at] == words[low:high], counts[at], 0)
    counts = np.empty(len(tokens), dtype=np.int64)
    for low in range(0, len(tokens), SLICE_TOKENS):
        counts[low:low + SLICE_TOKENS] = found[np.searchsorted(words, tokens[low:low + SLICE_TOKENS])]
    return counts


def bigram_levels(keys: np.ndarray, filters: list[Broadcast], pages: int) -> np.ndarray:
    """The highest level at which the filter holds each bigram, read by repeated membership probes; 0 for none."""
    found = np.zeros(len(keys), dtype=np.int8)
    for piece in filters:
        numbers, bits, _ = read_piece(piece)
        bits, slot = np.frombuffer(bits, dtype=np.uint8), np.full(pages + 1, -1)
        slot[numbers] = np.arange(len(numbers))
        for low in range(0, len(keys), SLICE_TOKENS):
            part, levels = keys[low:low + SLICE_TOKENS], found[low:low + SLICE_TOKENS]
            slots = slot[page_of(part, pages).astype(np.int64)]
            asked, level = np.flatnonzero(slots >= 0), 1
            while len(asked):
                first = slots[asked] * PAGE_BITS
                held = np.ones(len(asked), dtype=bool)
                for at in positions(part[asked], level):
                    at = first + at.astype(np.int64)
                    held &= (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
                asked = asked[held]
                levels[asked] = level
                level += 1
    return found


def level_counts(levels: np.ndarray) -> np.ndarray:
    """The training count that stands for each level of the filter."""
    levels = levels.astype(np.int64)
    return np.where(levels > 1, 1.5 * 2.0 ** (levels - 1), levels)


def _scored(totals: Totals, vocabulary: list[Broadcast], filters: list[Broadcast], pages: int):
    total, types = totals.tokens, totals.types
    growth = totals.once / max(types, 1)

    def sums(count: np.ndarray, before: np.ndarray, levels: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """Known tokens and log10 probabilities under both models, summed over each text."""
        base = np.log10((count + 0.1) / (total + 0.1 * (types + 1)))
        # Unseen words share what the seen ones give up, and each word its followers' variety with the word model.
        unseen = max(totals.once, 1) / (total + 1)
        word = np.where(count > 0, count / max(total, 1) * (1 - unseen), unseen)
        followers = np.minimum(before, types * (before / max(total, 1)) ** growth)
        back = np.where(before > 0, followers / np.maximum(before + followers, 1), 1.0)
        pair = np.where((count > 0) & (before > 0), level_counts(levels), 0)
        chance = (1 - back) * np.minimum(pair / np.maximum(before, 1), 1) + back * word
        return [np.add.reduceat(v, starts) for v in (count > 0, base, np.log10(chance))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens, lengths in token_blocks(batches):
            count, levels = word_counts(tokens, vocabulary), bigram_levels(bigrams(tokens), filters, pages)
            del tokens
            ends, found = np.cumsum(lengths), []
            for a, b in slices(lengths, SLICE_TOKENS):
                low, high = ends[a] - lengths[a], ends[b - 1]
                part = count[low:high].astype(float)
                before = np.append(float(count[low - 1]), part[:-1])  # the last text ends as the one before the first
                found.append(sums(part, before, levels[low:high], ends[a:b] - lengths[a:b] - low))
            known, base, score = (np.concatenate(column) for column in zip(*found))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(lengths), pa.array(known.astype(np.int64)),
                                   pa.array(base), pa.array(score)],
                                  names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return run


def text_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every text of ``docs``.

    Both tables have ``doc_id`` and ``text``.  Tokens are words (A-Z in lower case) and one end per text, so that a null
    or empty text has one token.  ``base_score`` is the log10 probability under word counts with 0.1 added to each;
    ``score`` that under the bigram model, smoothed with the word model, in which all unseen words are one.
    """
    docs, training = docs.select("doc_id", "text"), training.select("doc_id", "text")
    pages = training.count() // 2000 + 1
    words = stored(training.mapInArrow(_counted(lambda t: t, pages), PACKED).groupBy("page").applyInArrow(
        _word_page, PACKED + ", tokens long, types long, once long"), "words")
    totals = Totals(*(n or 0 for n in words.agg(F.sum("tokens"), F.sum("types"), F.sum("once")).first()))
    vocabulary = pieces(words)
    pages = totals.tokens * BITS_PER_TOKEN // PAGE_BITS + 1
    filters = pieces(stored(training.mapInArrow(_counted(bigrams, pages), PACKED).groupBy("page").applyInArrow(
        _filter_page, PACKED), "filter"))
    return (docs.mapInArrow(_scored(totals, vocabulary, filters, pages),
                            "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(totals.tokens).cast("long")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents`` by a model of those that are not held out."""
    docs, out = documents(spark, tables_dir), held_out(F.col("doc_id"), 10)
    return text_scores(docs, docs.where(~out)).select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
