"""Byte-level byte-pair encoding and decoding.

A text is cut by the split pattern of the vocabulary and every piece is merged on its own.  Candidate merges wait in a
rank queue: one bucket of positions per merge rank, and a hierarchical bitmap over the ranks whose lowest set bit names
the next bucket.  A piece of ``n`` bytes costs ``O(n log n)`` at worst, so a piece of a million letters without a blank
is no special case.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stockchain.llm.corpus import documents

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
LOOSE_BLANK = re.compile(r"\s (?!\S)")
#: Ids of so many stretches are kept for when they come again; none of them is longer than ``LONG_PIECE`` characters.
KEPT_STRETCHES = 400_000
LONG_PIECE = 64
#: Texts are encoded in parts of about so many bytes; a longer text is one of its own.
PART_BYTES = 4_000_000
#: Pieces that merge together share buckets of ``2^RANGE_BITS`` ranks.
RANGE_BITS = 11
NONE = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks from a rank file: base64 token, blank, rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class RankQueue:
    """Positions waiting under merge ranks; ``pop`` gives the lowest rank and in it the lowest position.

    ``summary`` has one bit for each word of 256 ranks that is not empty, each word one bit for each bucket.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.words = [0] * ((ranks >> 8) + 1)
        self.summary = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        self.words[rank >> 8] |= 1 << (rank & 255)
        self.summary |= 1 << (rank >> 8)

    def push_all(self, rank: int, positions: np.ndarray) -> None:
        """Put an array of positions into a bucket of arrays."""
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(positions)
            return
        self.buckets[rank] = [positions]
        self.words[rank >> 8] |= 1 << (rank & 255)
        self.summary |= 1 << (rank >> 8)

    def pop_all(self) -> tuple[int, np.ndarray]:
        """The next rank and all positions of its bucket of arrays."""
        at = (self.summary & -self.summary).bit_length() - 1
        word = self.words[at]
        low = word & -word
        rank = (at << 8) + low.bit_length() - 1
        bucket = self.buckets.pop(rank)
        self.words[at] = word ^ low
        if word == low:
            self.summary &= self.summary - 1
        return rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)

    def pop(self) -> tuple[int, int]:
        """The next rank and position; only for a queue whose ``summary`` is not 0."""
        at = (self.summary & -self.summary).bit_length() - 1
        word = self.words[at]
        low = word & -word
        rank = (at << 8) + low.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.words[at] = word = word ^ low
        if not word:
            self.summary &= self.summary - 1
        return rank, bucket[0]


class PairRanks:
    """Merge ranks of pairs of tokens, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[token[:i]] << 32) + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.values = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, ``NONE`` for one that never merges or has a side below 0."""
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.values[at], NONE)


class Runs(NamedTuple):
    """Runs of token ids, one behind another, and the length of each."""

    ids: np.ndarray
    counts: np.ndarray

    def take(self, order: np.ndarray) -> Runs:
        """The runs with these numbers, in this order."""
        counts = self.counts[order]
        shift = (np.cumsum(self.counts) - self.counts)[order] - (np.cumsum(counts) - counts)
        return Runs(self.ids[np.arange(counts.sum()) + np.repeat(shift, counts)], counts)

    def joined(self, *others: Runs) -> Runs:
        return Runs(*(np.concatenate(columns) for columns in zip(self, *others)))


NO_RUNS = Runs(np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64))


class BytePairEncoder:
    """Token ids of whole texts.

    Ids of short stretches are kept for when they come again.  Beyond ``KEPT_STRETCHES`` only those stay that did come
    again, which bounds a worker's memory.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens, self.numbers = pa.array(ranks, pa.binary()), np.array(list(ranks.values()), dtype=np.int32)
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.ranges = RankQueue((max(ranks.values()) >> RANGE_BITS) + 1)
        self.pairs = PairRanks(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.forget()

    def forget(self) -> None:
        self.words, self.runs, self.again = pa.array([], pa.string()), NO_RUNS, np.zeros(0, dtype=bool)

    def encode(self, texts: pa.Array) -> Runs:
        """Ids of all texts; a null text has none.

        A blank always begins a new piece unless white space stands on both its sides (or the text ends after it).
        So a text without such a blank is cut at its blanks first, and the split pattern only sees new words.
        """
        texts = pc.fill_null(texts, "")
        whole = {i: text for i, text in enumerate(texts.to_pylist()) if LOOSE_BLANK.search(text)}
        if whole:
            texts = pc.if_else(pa.array([i in whole for i in range(len(texts))]), "", texts)
        cut = pc.split_pattern(texts, " ")
        stretches, lengths = cut.flatten(), pc.list_value_length(cut).to_numpy()
        firsts = np.cumsum(lengths) - lengths
        follows = np.ones(len(stretches), dtype=bool)
        follows[firsts] = False
        heads = [self.split(whole.get(i, first)) for i, first in enumerate(stretches.take(pa.array(firsts)).to_pylist())]
        named = stretches.filter(pa.array(follows)).dictionary_encode()

        place = pc.fill_null(pc.index_in(named.dictionary, value_set=self.words), -1).to_numpy().astype(np.int64)
        self.again[place[place >= 0]] = True
        new = named.dictionary.filter(pa.array(place < 0))
        place[place < 0] = np.arange(len(self.words), len(self.words) + len(new))
        # A word of plain letters is one piece under the split pattern.
        split = [(" " + word,) if word.isalpha() else self.split(" " + word) for word in new.to_pylist()]
        learned = self.learn(split + heads)
        runs = self.runs.joined(learned)
        order = np.empty(len(stretches), dtype=np.int64)
        order[follows] = place[named.indices.to_numpy()]
        order[firsts] = np.arange(len(runs.counts) - len(heads), len(runs.counts))
        found = runs.take(order)
        self.keep(new, learned)
        return Runs(found.ids, np.add.reduceat(found.counts, firsts))

    def keep(self, new: pa.Array, learned: Runs) -> None:
        """Remember the new words, of which ``learned`` begins with the ids."""
        short = pc.less_equal(pc.binary_length(new), LONG_PIECE)
        learned = learned.take(np.flatnonzero(short.to_numpy(zero_copy_only=False)))
        self.words, self.runs = pa.concat_arrays([self.words, new.filter(short)]), self.runs.joined(learned)
        self.again = np.append(self.again, np.zeros(len(learned.counts), dtype=bool))
        if len(self.words) > KEPT_STRETCHES:
            self.words, self.runs = self.words.filter(pa.array(self.again)), self.runs.take(np.flatnonzero(self.again))
            self.again = np.zeros(len(self.words), dtype=bool)
            if len(self.words) > KEPT_STRETCHES // 2:
                self.forget()

    def learn(self, stretches: list[Sequence[str]]) -> Runs:
        """Ids of stretches that are cut into pieces: long pieces merge each on its own, the others all in one queue."""
        named = pa.array([piece for pieces in stretches for piece in pieces], pa.string()).dictionary_encode()
        pieces = named.dictionary.cast(pa.binary())
        token = pc.fill_null(pc.index_in(pieces, value_set=self.tokens), -1).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        kinds = [np.flatnonzero(kind) for kind in (token >= 0, (token < 0) & (lengths > LONG_PIECE),
                                                   (token < 0) & (lengths <= LONG_PIECE))]
        whole = Runs(self.numbers[token[kinds[0]]], np.ones(len(kinds[0]), dtype=np.int64))
        long = [np.array(self.merge(piece), dtype=np.int32) for piece in pieces.take(pa.array(kinds[1])).to_pylist()]
        runs = whole.joined(*(Runs(ids, np.array([len(ids)])) for ids in long),
                            self.merge_together(pieces.take(pa.array(kinds[2]))))
        place = np.empty(len(pieces), dtype=np.int64)
        place[np.concatenate(kinds)] = np.arange(len(pieces))
        found = runs.take(place[named.indices.to_numpy()])
        ends = np.cumsum([0] + [len(pieces) for pieces in stretches])
        return Runs(found.ids, np.diff(np.append(0, np.cumsum(found.counts))[ends]))

    def merge_together(self, pieces: pa.Array) -> Runs:
        """Token ids of many pieces.

        The pieces lie one behind another and share a queue with a bucket for each range of ranks.  Of the positions in
        a bucket, the one of the lowest rank merges in each piece, the leftmost among equals; the others wait, since the
        merge may have made a lower rank beside them.
        """
        if not len(pieces):
            return NO_RUNS
        queue, rank_of = self.ranges, self.pairs.of
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(pieces.to_pylist()), dtype=np.uint8)
        size, starts = len(data), np.cumsum(lengths) - lengths
        owner = np.repeat(np.arange(len(pieces)), lengths)
        ids = np.append(self.bytes[data], -1)
        right, left = np.arange(1, size + 2), np.arange(-1, size)
        right[np.cumsum(lengths) - 1] = size
        left[starts] = size
        left = np.append(left, size)

        def push(ranks: np.ndarray, positions: np.ndarray) -> None:
            real = ranks != NONE
            ranges, positions = ranks[real] >> RANGE_BITS, positions[real]
            order = np.argsort(ranges, kind="stable")
            ranges, positions = ranges[order], positions[order]
            cuts = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1)).tolist()
            for low, high in zip(cuts, cuts[1:]):
                queue.push_all(int(ranges[low]), positions[low:high])

        waiting = np.append(rank_of(ids[:-1], ids[right[:size]]), NONE)
        push(waiting[:-1], np.arange(size))
        while queue.summary:
            bucket, at = queue.pop_all()
            at = np.sort(at[waiting[at] >> RANGE_BITS == bucket])
            if not len(at):
                continue
            at = at[np.diff(at, prepend=-1) > 0]
            first = np.flatnonzero(np.diff(owner[at], prepend=-1))
            places = (waiting[at] << 32) + at
            least = np.minimum.reduceat(places, first)
            later = places != np.repeat(least, np.diff(first, append=len(at)))
            if later.any():
                queue.push_all(bucket, at[later])
            at = at[~later]
            gone = right[at]
            end, before = right[gone], left[at]
            ids[at], ids[gone], waiting[gone] = waiting[at], -1, NONE
            right[at], left[end] = end, at
            waiting[at] = after = rank_of(ids[at], ids[end])
            waiting[before] = ahead = rank_of(ids[before], ids[at])
            push(np.concatenate([after, ahead]), np.concatenate([at, before]))
        alive = ids[:-1] >= 0
        return Runs(ids[:-1][alive].astype(np.int32), np.add.reduceat(alive, starts, dtype=np.int64))

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the pair of the lowest rank merges first, the leftmost among equals."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        rank_of, queue, size = self.ranks.get, self.queue, len(piece)
        push, pop = queue.push, queue.pop
        after, before = list(range(1, size + 2)), list(range(-1, size + 1))
        waiting = [rank_of(piece[i:i + 2]) for i in range(size - 1)] + [None, None]
        for i, rank in enumerate(waiting):
            if rank is not None:
                push(rank, i)
        while queue.summary:
            rank, i = pop()
            if waiting[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            waiting[gone] = None
            waiting[i] = merged = rank_of(piece[i:after[end]]) if end < size else None
            if merged is not None:
                push(merged, i)
            if i:
                left = before[i]
                waiting[left] = merged = rank_of(piece[left:end])
                if merged is not None:
                    push(merged, left)
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[piece[i:after[i]]])
            i = after[i]
        return ids


def parts_of(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in parts of about ``PART_BYTES``, each of at least one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
        yield texts.slice(low, high - low)
        low = high


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of each whole ``text``, without special tokens.

    A null or empty text has no tokens.  An existing column ``ids`` is replaced.  The vocabulary (bounded by its
    file, not by the data) is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    made: list = []

    # Not deterministic for the optimizer, which would else encode every text again for each use of its ids.
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(BytePairEncoder(shared.value))
        parts = [made[0].encode(part) for part in parts_of(texts)]
        ends = np.cumsum(np.concatenate([[0], *(counts for _, counts in parts)]), dtype=np.int64)
        if ends[-1] >= 2**31:
            raise ValueError("a batch holds over 2^31 tokens; lower spark.sql.execution.arrow.maxRecordsPerBatch")
        tokens = np.concatenate([np.zeros(0, dtype=np.int32), *(ids for ids, _ in parts)])
        return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(tokens, pa.int32()))

    return docs.withColumn(ids, encoded.asNondeterministic()(text))


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the column ``out``: the bytes that the token ids stand for; null ids give no bytes.

    Ids outside the vocabulary fail the job.  Bytes, not text: a cut sequence of ids may end inside a character.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    made: list[pa.Array] = []

    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        if not made:
            tokens = {rank: token for token, rank in shared.value.items()}
            made.append(pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()))
        out = [pa.array([], pa.binary())]
        for low in range(0, len(rows), 500):
            part = rows.slice(low, 500)
            ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(part), 0).to_numpy()))
            tokens = made[0].take(part.flatten())
            if tokens.null_count:
                raise ValueError("an id is not in the vocabulary")
            # The bytes of the tokens lie one behind another: only the ends of the texts are new.
            _, offsets, data = tokens.buffers()
            offsets = np.frombuffer(offsets, dtype=np.int32)[ends] if len(tokens) else np.zeros(len(ends), np.int32)
            out.append(pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), data]))
        return pa.concat_arrays(out)

    return docs.withColumn(out, decoded(ids))


@F.arrow_udf(BinaryType())
def packed_ids(rows: pa.Array) -> pa.Array:
    """Token ids as little-endian unsigned 32-bit integers."""
    return pa.array([row.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes() if row.is_valid else b""
                     for row in rows], pa.binary())


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's token count, the SHA-256 of its ids and that of the bytes they decode to.

    ``vocabulary`` is a rank file; by default the multilingual one in the folder ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    tokens = encode(documents(spark, tables_dir).select("doc_id", "text"), ranks).drop("text")
    return decode(tokens, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(packed_ids("token_ids"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
