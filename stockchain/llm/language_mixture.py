"""Languages of a text as a mixture, and the one that most of it is written in.

Every run of letters has a likelihood under each learned language, from counts of the n-grams in and around it.  A text
draws its runs from several languages in unknown proportions, which expectation-maximisation estimates.  A language more
always fits a little better, so each one has to earn its place: the set of languages with the best penalised likelihood
is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.llm.corpus import documents, held_out

#: Letters with their neighbours on both sides are counted under so many hashed numbers.
BUCKETS = 1 << 15
#: A language's counts are mixed with this many n-grams of the whole corpus, so that rare ones are not taken for proof.
PRIOR_GRAMS = 1_000
MOST_LANGUAGES = 256
PART_CHARACTERS = 400_000
#: Runs of letters longer than this (scripts without blanks) are judged in pieces.
LONGEST_RUN = 16
#: Each letter is part of three n-grams, whose likelihoods are not independent.
OVERLAP = 3
STEPS = 12
UNKNOWN = "und"
IS_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])

RESULT = "doc_id long, lang_pred string, score double, languages map<string,double>"


class LanguageModel(NamedTuple):
    """Learned languages and the log-probability of each hashed n-gram in them, one row per n-gram."""

    languages: list[str]
    grams: np.ndarray


class Runs(NamedTuple):
    """Hashed n-grams of several texts, the first one of each run of letters, and each run's text."""

    grams: np.ndarray
    starts: np.ndarray
    text: np.ndarray


def letter_runs(texts: list[str | None]) -> Runs:
    """The n-gram around every letter: the letter, both neighbours, and 0 for a neighbour that is no letter."""
    lowered = [(text or "").lower() for text in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    letter = IS_LETTER[codes]
    codes = np.where(letter, codes, 0)
    at = np.flatnonzero(letter)
    key = (codes[at - 1] * np.uint64(0x9E3779B97F4A7C15) ^ codes[at] * np.uint64(0xC2B2AE3D27D4EB4F)
           ^ codes[at + 1] * np.uint64(0x165667B19E3779F9))
    grams = ((key ^ (key >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(49)).astype(np.int64)
    new = np.flatnonzero(~letter[at - 1])
    length = np.diff(new, append=len(at))
    # Longer runs begin anew every LONGEST_RUN letters.
    pieces = -(-length // LONGEST_RUN)
    inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(new, pieces) + inner * LONGEST_RUN
    ends = np.cumsum([len(text) + 1 for text in lowered]) + 1
    return Runs(grams, starts, np.searchsorted(ends, at[starts], side="right"))


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, cut so that its texts (second column) have about ``PART_CHARACTERS`` together."""
    sizes = np.cumsum([len(text.as_py() or "") + 1 for text in batch.column(1)])
    low = 0
    while low < batch.num_rows:
        before = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, before + PART_CHARACTERS, side="right")))
        yield batch.slice(low, high - low)
        low = high


def learn(labelled: DataFrame) -> LanguageModel:
    """N-gram counts of every language over all of ``labelled`` (``lang``, ``text``); rows without a language are left out.

    Each task counts on its own, so what is shuffled and collected is bounded by the languages and ``BUCKETS``.  More
    than ``MOST_LANGUAGES`` different languages fail the job: the column then holds something else.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in parts(batch):
                langs = part.column(0).to_pylist()
                runs = letter_runs(part.column(1).to_pylist())
                of = np.repeat(runs.text, np.diff(runs.starts, append=len(runs.grams)))
                for lang in set(langs):
                    mine = np.array([name == lang for name in langs])
                    total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                    total += np.bincount(runs.grams[mine[of]], minlength=BUCKETS)
                if len(counts) > MOST_LANGUAGES:
                    raise ValueError(f"over {MOST_LANGUAGES} different languages")
        for lang, total in counts.items():
            gram = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(gram), "gram": pa.array(gram, pa.int32()),
                                              "n": total[gram]})

    rows = labelled.where("lang is not null").select("lang", "text")
    languages = sorted(r.lang for r in rows.select("lang").distinct().limit(MOST_LANGUAGES + 1).collect())
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"over {MOST_LANGUAGES} different languages")
    found = rows.mapInArrow(counted, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    counts = np.zeros((BUCKETS, len(languages)))
    number = {lang: i for i, lang in enumerate(languages)}
    counts[table["gram"].to_numpy(), [number[lang] for lang in table["lang"].to_pylist()]] = table["n"].to_numpy()
    common = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + BUCKETS)
    return LanguageModel(languages, np.log((counts + PRIOR_GRAMS * common) / (counts.sum(axis=0) + PRIOR_GRAMS)))


def _fitted(likely: np.ndarray, firsts: np.ndarray, text: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the ``allowed`` languages in each text, and the log-likelihood of its runs (relative to ``likely``)."""
    runs = np.diff(firsts, append=len(text))[:, None]
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        mine = likely * share[text]
        mine /= mine.sum(axis=1, keepdims=True)
        share = np.add.reduceat(mine, firsts) / runs
    return share, np.add.reduceat(np.log((likely * share[text]).sum(axis=1)), firsts)


def mixtures(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of all languages in each text (0 for those not in it; all 0 for a text without letters), and how sure
    its main language is: the posterior chance of that language if the text had just one.
    """
    size, runs = len(model.languages), letter_runs(texts)
    out, sure = np.zeros((len(texts), size)), np.zeros(len(texts))
    if not len(runs.grams) or not size:
        return out, sure
    logs = np.add.reduceat(model.grams[runs.grams], runs.starts) / OVERLAP
    found, firsts, text = np.unique(runs.text, return_index=True, return_inverse=True)
    alone = np.add.reduceat(logs, firsts)
    top = logs.max(axis=1, keepdims=True)
    likely = np.maximum(np.exp(logs - top), 1e-30)

    # Candidates: the best single language, then the others by their share when all are allowed.
    share, _ = _fitted(likely, firsts, text, np.ones((len(found), size)))
    share[np.arange(len(found)), alone.argmax(axis=1)] = 2
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    penalty = np.log(np.diff(firsts, append=len(text)) + 1) / 2 + 1
    best, kept = None, None
    for languages in range(1, size + 1):
        share, fit = _fitted(likely, firsts, text, (rank < languages).astype(float))
        fit -= penalty * (languages - 1)
        if best is None:
            best, kept, growing = fit, share, np.ones(len(found), dtype=bool)
            continue
        growing &= fit > best
        if not growing.any():
            break
        best, kept = np.where(growing, fit, best), np.where(growing[:, None], share, kept)
    out[found] = kept
    main = kept.argmax(axis=1)
    apart = alone - alone[np.arange(len(found)), main][:, None]
    sure[found] = 1 / np.exp(np.minimum(apart, 700)).sum(axis=1)
    return out, sure


def languages_of(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Main language of every text (``doc_id``, ``text``): ``doc_id, lang_pred, score, languages``.

    ``languages`` holds the languages found and their shares of the text's runs of letters; ``lang_pred`` is the one with
    the greatest share (the first by name among equals) and ``score`` that share times how sure the language is.  A
    text that is null or has no letter is ``und`` with score 0, as is every text when nothing was learned.  Repeated rows
    stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            for part in parts(batch):
                shares, sure = mixtures(learned, part.column(1).to_pylist())
                some = shares.any(axis=1) if shares.size else np.zeros(part.num_rows, dtype=bool)
                main = shares.argmax(axis=1) if shares.size else np.zeros(part.num_rows, dtype=int)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([learned.languages[i] if ok else UNKNOWN for i, ok in zip(main, some)]),
                    pa.array(np.minimum((shares.max(axis=1) if shares.size else 0) * sure, 1.0)),
                    pa.array([[(learned.languages[i], row[i]) for i in np.flatnonzero(row)] for row in shares],
                             pa.map_(pa.string(), pa.float64()))],
                    names=["doc_id", "lang_pred", "score", "languages"])

    return docs.select("doc_id", "text").mapInArrow(judged, RESULT)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the texts and languages of those that are not held out."""
    docs = documents(spark, tables_dir)
    model = learn(docs.where(~held_out(F.col("doc_id"), 5)))
    return languages_of(docs, model).select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "lang_pred", "score",
                                            "languages")
