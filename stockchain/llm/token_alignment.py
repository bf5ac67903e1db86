"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences tile the same bytes.  Each token start is looked up among the starts of the other side with an
as-of merge keyed by document, which gives the token that covers it; the union of both directions is every overlap.
Byte offsets where tokens of both sides end cut the text into groups that correspond to each other.

How many documents link a pair of token ids is a count over the whole corpus.  Documents are therefore handled in
blocks: each block counts its own pairs first, so that a pair found in every document reaches the corpus-wide sum once
a block, and the totals come back to the block, where its documents look them up.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.llm.bpe import SPLIT_PATTERN
from stockchain.llm.corpus import documents, stored

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Texts are tokenized in parts of so many characters, and blocks closed beyond so many; a longer text is one of its own.
PART_CHARACTERS = 500_000
BLOCK_CHARACTERS = 8_000_000
PAIR_SHIFT = 32

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
BLOCK = f"block string, {DOCUMENT}, linked binary, times binary, pairs array<long>, pair_docs array<long>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class Tokenizers:
    """Both tokenizers and the byte lengths of their tokens.

    Side A is a byte-level vocabulary (JSON) whose merges are ranked by the ids of what they make; side B is a
    SentencePiece model with byte fallback.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        symbols = byte_symbols()
        described = json.loads(byte_level)
        special = {t["content"] for t in described.get("added_tokens", [])}
        ranks = {bytes(map(symbols.__getitem__, token)): i for token, i in described["model"]["vocab"].items()
                 if token not in special}
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        made = [described["model"]["vocab"]["".join(pair)] for pair in merges]
        if made != sorted(made):
            raise ValueError("the byte-level vocabulary does not number its tokens in the order of its merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_length = np.zeros(max(self.a_bytes) + 1, dtype=np.int64)
        self.a_length[list(self.a_bytes)] = list(map(len, self.a_bytes.values()))
        self.b_length = np.array(list(map(len, self.b_bytes)), dtype=np.int64)
        # A token id behind each of the marks that can stand before it in a written group.
        self.size = max(len(self.a_length), len(self.b_length))
        self.written = np.array([f"{mark}{i}" for mark in ("", ",", "|", ";") for i in range(self.size)], dtype=object)

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides for a blank and each text; none where a side does not give the text back."""
        a, b = [], self.b.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(texts):
            data = f" {text}".encode() if text else b""
            ids = self.a.encode_ordinary(f" {text}") if text else []
            if not text or b"".join(map(self.b_bytes.__getitem__, b[i])) != data or self.a.decode_bytes(ids) != data:
                ids, b[i] = [], []
            a.append(ids)
        return a, b


class Aligned(NamedTuple):
    """Alignment of several texts: counts per text, and their overlapping token occurrences."""

    counts: dict[str, np.ndarray]
    groups: list[str]
    text: np.ndarray
    pair: np.ndarray


def _side(ids: list[list[int]], lengths: np.ndarray) -> pd.DataFrame:
    """One row per token, with its text, id, and start and end among the bytes of all texts."""
    flat = np.fromiter((i for row in ids for i in row), dtype=np.int64, count=sum(map(len, ids)))
    end = np.cumsum(lengths[flat])
    return pd.DataFrame({"start": end - lengths[flat], "text": np.repeat(np.arange(len(ids)), list(map(len, ids))),
                         "id": flat, "end": end})


def align(tokenizers: Tokenizers, texts: list[str | None]) -> Aligned:
    """Overlaps and groups of the tokens of each text."""
    a_ids, b_ids = tokenizers.encode(texts)
    a, b = _side(a_ids, tokenizers.a_length), _side(b_ids, tokenizers.b_length)
    keys = ["start", "text", "id"]
    covers_a = pd.merge_asof(a[keys], b[keys].assign(at=b["start"]), on="start", by="text", suffixes=("_a", "_b"))
    covers_b = pd.merge_asof(b[keys], a[keys].assign(at=a["start"]), on="start", by="text", suffixes=("_b", "_a"))
    # Two tokens with the same start find each other in both directions.
    covers_b = covers_b[covers_b["at"] < covers_b["start"]]
    links = pd.concat([covers_a[["text", "id_a", "id_b"]], covers_b[["text", "id_a", "id_b"]]])

    ends = np.intersect1d(a["end"], b["end"], assume_unique=True)
    size = len(texts)
    counts = {"n_a": np.bincount(a["text"], minlength=size), "n_b": np.bincount(b["text"], minlength=size),
              "n_groups": np.bincount(a["text"][np.searchsorted(a["end"], ends)], minlength=size),
              "n_links": np.bincount(links["text"], minlength=size)}
    return Aligned(counts, _written_groups(tokenizers, a, b, ends, size), links["text"].to_numpy(),
                   (links["id_a"].to_numpy(np.int64) << PAIR_SHIFT) + links["id_b"].to_numpy(np.int64))


def _written_groups(tokenizers: Tokenizers, a: pd.DataFrame, b: pd.DataFrame, ends: np.ndarray, size: int) -> list[str]:
    """The groups of every text, written ``a1,a2|b1;a3|b2,b3``."""
    place = np.concatenate([np.searchsorted(ends, a["end"]) * 2, np.searchsorted(ends, b["end"]) * 2 + 1])
    order = np.argsort(place, kind="stable")
    place, text = place[order], np.concatenate([a["text"], b["text"]])[order]
    ids = np.concatenate([a["id"], b["id"]])[order]
    mark = np.ones(len(ids), dtype=np.int64)
    mark[1:][place[1:] != place[:-1]] = 2
    mark[1:][place[1:] // 2 != place[:-1] // 2] = 3
    bounds = np.searchsorted(text, np.arange(size + 1))
    mark[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0
    parts = tokenizers.written[mark * tokenizers.size + ids]
    return ["".join(parts[low:high]) for low, high in zip(bounds, bounds[1:])]


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed."""
    return zstandard.compress(numbers.astype("<u4").tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype="<u4").astype(np.int64)


def _block_rows(doc_ids: list[int], parts: list[Aligned]) -> pa.RecordBatch:
    """A row per document.  ``linked`` has the places of its pairs among the sorted ``pairs`` of the block, as steps,
    ``times`` how often each occurs.  The block's pairs and the number of its documents with each stand in its first row.
    """
    firsts = np.cumsum([0, *(len(part.groups) for part in parts)])
    pairs, place = np.unique(np.concatenate([part.pair for part in parts]), return_inverse=True)
    text = np.concatenate([part.text + first for part, first in zip(parts, firsts)])
    cells, times = np.unique(text * max(len(pairs), 1) + place, return_counts=True)
    text, place = np.divmod(cells, max(len(pairs), 1))
    bounds = np.searchsorted(text, np.arange(len(doc_ids) + 1))
    rows = list(zip(bounds, bounds[1:]))
    rest = [None] * (len(doc_ids) - 1)
    columns = {name: np.concatenate([part.counts[name] for part in parts]) for name in ("n_a", "n_b", "n_groups", "n_links")}
    groups = [g for part in parts for g in part.groups]
    return pa.RecordBatch.from_pydict({
        "block": [uuid.uuid4().hex] * len(doc_ids), "doc_id": pa.array(doc_ids, pa.int64()), **columns,
        "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
        "linked": pa.array([packed(np.diff(place[low:high], prepend=0)) for low, high in rows], pa.binary()),
        "times": pa.array([packed(times[low:high]) for low, high in rows], pa.binary()),
        "pairs": pa.array([pairs, *rest], pa.list_(pa.int64())),
        "pair_docs": pa.array([np.bincount(place, minlength=len(pairs)), *rest], pa.list_(pa.int64()))})


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str | None], int]]:
    """Ids, texts and characters of the rows, about ``PART_CHARACTERS`` at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or "") + 1
            if size >= PART_CHARACTERS:
                yield ids, texts, size
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts, size


def token_alignment(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """How the tokens of two tokenizers correspond in every text of ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id, n_a, n_b`` (tokens), ``n_groups``, ``n_links`` (overlapping token occurrences), ``n_best`` (links
    whose pair of ids is linked in as many documents as any pair of its A id), ``count_sum`` (those document counts over
    all links) and ``groups_sha256`` (of the groups as token ids, written ``a1,a2|b1;a3|b2,b3``).

    Side A reads a blank and the text, side B adds the blank itself.  A text that is null, empty or not given back byte
    for byte by both sides has no tokens: its numbers are 0 and its digest is empty.  Repeated rows count as documents of
    their own; other columns are ignored; an empty table gives an empty result.

    ``byte_level`` and ``pieces`` are the contents of the two vocabulary files, which are sent to the workers.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*files.value)
        ids, parts, size = [], [], 0
        for part_ids, texts, part_size in _parts(batches):
            ids += part_ids
            parts.append(align(tokenizers, texts))
            size += part_size
            if size >= BLOCK_CHARACTERS:
                yield _block_rows(ids, parts)
                ids, parts, size = [], [], 0
        if ids:
            yield _block_rows(ids, parts)

    blocks = stored(docs.select("doc_id", "text").mapInArrow(aligned, BLOCK), "aligned-tokens")
    in_block = (blocks.where("pairs is not null")
                .select("block", F.explode(F.arrays_zip("pairs", "pair_docs")).alias("found"))
                .select("block", F.col("found.pairs").alias("pair"), F.col("found.pair_docs").alias("docs")))
    totals = in_block.groupBy("pair").agg(F.sum("docs").alias("docs"))
    totals = stored(totals, "token-pairs")
    # At most one row for each id of side A.
    first = F.shiftright("pair", PAIR_SHIFT)
    highest = totals.groupBy(first.alias("a")).agg(F.max("docs").alias("most"))
    judged = (totals.join(F.broadcast(highest), first == F.col("a"))
              .select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")))
    known = in_block.select(F.col("block").alias("found_in"), "pair").join(judged, "pair")

    def looked_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        count, best = known["docs"].to_numpy()[order], known["best"].to_numpy()[order]
        sums = []
        for linked, times in zip(rows["linked"].to_pylist(), rows["times"].to_pylist()):
            place, n = np.cumsum(unpacked(linked)), unpacked(times)
            sums.append((int(n[best[place]].sum()), int((n * count[place]).sum())))
        found = pa.array([s[0] for s in sums], pa.int64()), pa.array([s[1] for s in sums], pa.int64())
        return pa.table([*(rows[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), *found,
                         rows["groups_sha256"]], names=[c.split()[0] for c in RESULT.split(", ")])

    return (blocks.drop("pairs", "pair_docs").groupBy("block")
            .cogroup(known.groupBy("found_in")).applyInArrow(looked_up, RESULT))


def aligned_documents(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """The token alignment of all documents; ``vocabularies`` is the folder of the two vocabulary files, by default
    the one that ``TOKENIZER_DIR`` names."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, \
            open(os.path.join(folder, PIECE_VOCABULARY), "rb") as b:
        return token_alignment(documents(spark, tables_dir), a.read(), b.read())
