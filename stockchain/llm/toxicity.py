"""Toxicity of documents by a string kernel.

Words are compared by the character subsequences they share, gaps allowed, so that an insult with inserted, dropped or
changed characters stays close to the plain one.  The kernel of two sentences is the sum over all their word pairs.  A
support vector machine on Nyström landmarks learns which sentences are toxic from labelled documents; a document scores
as its most toxic sentence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from sys import intern
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.llm.corpus import documents, held_out
from stockchain.llm.shingles import mixed
from stockchain.sources.parquet import read_table

#: At most so many labelled documents of each class are learned from.
TRAINING_DOCUMENTS = 1_000
LANDMARKS = 96
SENTENCE_WORDS = 8
LONGEST_WORD = 24
TABLE_BITS = 17
GAP_DECAY = 0.6
#: Steps from the first to the second and third character of a subsequence.
STEPS = [(i, j) for j in range(2, 5) for i in range(1, j)]
#: A worker keeps the values of so many words.
KEPT_WORDS = 250_000


class Model(NamedTuple):
    """Weights of hashed subsequences, and how a sentence's margin becomes a score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def sentences(text: str | None) -> Iterator[list[str]]:
    """Distinct lower-case words of each sentence; a long one comes in parts of ``SENTENCE_WORDS`` words.

    A word longer than ``LONGEST_WORD`` may be a whole text without blanks: each of its parts is a sentence of its own.
    """
    for sentence in (text or "").lower().replace("\n", ". ").split(". "):
        words = sentence.split()
        long = [part for word in words if len(word) > LONGEST_WORD for part in word_parts(word)]
        if long:
            words = [word for word in words if len(word) <= LONGEST_WORD]
            yield from ([part] for part in dict.fromkeys(long))
        for low in range(0, len(words), SENTENCE_WORDS):
            yield list(dict.fromkeys(words[low:low + SENTENCE_WORDS]))


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subsequences of three characters of each word and their weights, as two matrices with a row per word.

    Rows have length one where no subsequence repeats.
    """
    width = max(map(len, words)) + 7
    text = "".join(("^" + w + "$").ljust(width, "\0") for w in words)
    chars = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").reshape(len(words), width).astype(np.uint64)
    keys, values = [], []
    for i, j in STEPS:
        a, b, c = chars[:, :width - 5], chars[:, i:width - 5 + i], chars[:, j:width - 5 + j]
        keys.append((mixed((a << np.uint64(42)) | (b << np.uint64(21)) | c) >> np.uint64(64 - TABLE_BITS)).astype(np.int64))
        values.append((c > 0) * GAP_DECAY ** (j - 2))
    value = np.hstack(values)
    return np.hstack(keys), value / np.maximum(np.sqrt((value ** 2).sum(axis=1, keepdims=True)), 1e-9)


def word_parts(word: str) -> list[str]:
    """Overlapping parts of a long word that miss none of its subsequences."""
    return [word[i:i + LONGEST_WORD] for i in range(0, len(word) - 4, LONGEST_WORD - 4)]


class WordValues(dict):
    """What each word adds to the margin of its sentence; emptied at ``KEPT_WORDS`` words."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def learn(self, words: set[str]) -> None:
        """Value all ``words``."""
        new = [w for w in words if w not in self]
        if len(self) + len(new) > KEPT_WORDS:
            self.clear()
            new = list(words)
        short = sorted(new, key=len)
        for low in range(0, len(short), 4096):
            part = short[low:low + 4096]
            keys, values = subsequences(part)
            self.update(zip(part, (self.weights[keys] * values).sum(axis=1).tolist()))


def margins(texts: list[str | None], model: Model, values: WordValues) -> np.ndarray:
    """The largest margin over the sentences of each text; the bias alone for a text without words."""
    out = np.full(len(texts), model.bias)
    for low in range(0, len(texts), 50):
        split = [list(sentences(text)) for text in texts[low:low + 50]]
        values.learn({w for parts in split for words in parts for w in words})
        for i, parts in enumerate(split, low):
            if parts:
                out[i] += max([sum([values[w] for w in words]) for words in parts])
    return out


def _word_features(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Kernel of every word with every landmark; ``landmarks`` holds one column of hashed weights for each."""
    out = np.zeros((len(words), landmarks.shape[1]), dtype=np.float32)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for low in range(0, len(words), 256):
        part = order[low:low + 256]
        keys, values = subsequences([words[i] for i in part])
        out[part] = (values.astype(np.float32)[:, None, :] @ landmarks[keys])[:, 0]
    return out


def _separate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, classes balanced; the last is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    cost = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(x.dtype)
    w = np.zeros(x.shape[1])
    for _ in range(20):
        active = y * (x @ w) < 1
        weighted = x[active] * cost[active, None]
        new = np.linalg.solve((weighted.T @ x[active]).astype(float) + 1e-4 * np.eye(len(w)), weighted.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit(texts: list[str | None], toxic: np.ndarray, share: float) -> Model:
    """Learn from whole documents labelled 0 or 1; ``share`` of all labelled documents are toxic.

    A toxic document need not be toxic throughout: only its most suspicious sentence is learned from, chosen anew by each
    of a few models.  All sentences of the other documents count.  With one class only, every score is that class's.
    """
    if not len(texts) or toxic.min() == toxic.max():
        return Model(np.zeros(1 << TABLE_BITS), 0.0, 0.0, 4.0 if len(texts) and toxic.min() else -4.0)
    split = [[[intern(w) for w in words] for words in sentences(t)] for t in texts]
    seen = [Counter(), Counter()]
    for parts, label in zip(split, toxic):
        seen[label].update({w for words in parts for w in words})
    odds = {w: np.log((n + 0.5) / (seen[0][w] + 0.5) * (toxic == 0).sum() / (toxic == 1).sum())
            for w, n in seen[1].items()}
    telling = sorted(odds, key=lambda w: (-odds[w] * seen[1][w], w))[:LANDMARKS // 2]
    usual = [w for w, _ in seen[0].most_common(LANDMARKS)]
    chosen = list(dict.fromkeys(telling + usual))[:LANDMARKS]
    table = np.zeros((1 << TABLE_BITS, len(chosen)), dtype=np.float32)
    keys, values = subsequences(chosen)
    for i in range(len(chosen)):
        np.add.at(table[:, i], keys[i], values[i])

    among = _word_features(chosen, table).astype(float)
    size, axes = np.linalg.eigh((among + among.T) / 2)
    keep = size > 1e-3 * size.max()
    whiten = axes[:, keep] / np.sqrt(size[keep])
    words = sorted({w for parts in split for p in parts for w in p})
    number, features = {w: i for i, w in enumerate(words)}, (_word_features(words, table) @ whiten).astype(np.float32)

    def of(part: list[str]) -> np.ndarray:
        return features[[number[w] for w in part]].sum(axis=0)

    clean = np.array([of(p) for parts, label in zip(split, toxic) if not label for p in parts], dtype=np.float32)
    suspects = [parts for parts, label in zip(split, toxic) if label and parts]
    worth = np.array([odds.get(w, 0.0) for w in words])
    for _ in range(4):
        picked = np.array([of(max(parts, key=lambda p: sum(worth[number[w]] for w in p))) for parts in suspects])
        w = _separate(np.vstack([picked, clean]), np.repeat([1.0, -1.0], [len(picked), len(clean)]))
        worth = features @ w[:-1]

    model = Model(table @ (whiten @ w[:-1]), float(w[-1]), 1.0, 0.0)
    found = margins(texts, model, WordValues(model.weights))
    weight = np.where(toxic == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    slope, offset = 1.0, 0.0
    for _ in range(50):  # logistic regression of the label on the margin, by Newton's steps
        p = 1 / (1 + np.exp(-np.clip(slope * found + offset, -30, 30)))
        x = np.stack([found, np.ones_like(found)], axis=1)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                               x.T @ (weight * (toxic - p)) - 1e-3 * np.array([slope, offset]))
        slope, offset = slope + step[0], offset + step[1]
    return model._replace(slope=float(slope), offset=float(offset))


def _fitted(share: float):
    """The model of all rows that the task reads, as one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((doc_id, text or "", toxic) for batch in batches for doc_id, text, toxic in zip(
            *(batch.column(name).to_pylist() for name in ("doc_id", "text", "toxic"))))
        model = fit([text for _, text, _ in rows], np.array([toxic for _, _, toxic in rows], dtype=int), share)
        yield pa.record_batch([pa.array([model.weights.tobytes()], pa.binary()),
                               *(pa.array([float(v)]) for v in model[1:])], names=Model._fields)
    return run


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """The model of at most ``TRAINING_DOCUMENTS`` labelled documents of each class, none of them held out.

    The sample is bounded, so it is learned from in one task.  Labels other than 0 and 1 are passed over.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"), 5))
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
              for k in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]).select("doc_id", "toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    row = (docs.select("doc_id", "text").join(sample, "doc_id").repartition(1)
           .mapInArrow(_fitted(share), "weights binary, bias double, slope double, offset double").first())
    if row is None:
        return fit([], np.zeros(0, dtype=int), share)
    return Model(np.frombuffer(row["weights"]), row["bias"], row["slope"], row["offset"])


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row: from 0 to 1, over 0.5 when toxic is likelier; empty and null texts score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        values = WordValues(model.weights)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                margin = margins(part.column("text").to_pylist(), model, values)
                score = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -30, 30)))
                yield pa.record_batch([part.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from the labels of ids that are not held out."""
    docs = documents(spark, tables_dir)
    model = learn(docs, read_table(spark, tables_dir, "labels"))
    return toxicity_scores(docs, model).select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score",
                                               (F.col("score") >= 0.5).cast("int").alias("predicted"))
