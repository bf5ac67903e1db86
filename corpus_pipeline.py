"""The corpus pipeline: from raw documents to token ids.

Each stage reads what the one before it kept.  All but the last return the columns of the documents table; source mixing
adds ``repeats``, how often a document counts in the mix, which the token ids keep.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockchain.llm import bpe, line_runs, minhash, mixing, toxicity
from stockchain.llm.corpus import documents, stored
from stockchain.sources.parquet import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels of these documents, does not reject."""
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    rejected = toxicity.toxicity_scores(docs, model).where("score >= 0.5")
    return docs.join(rejected, "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that occurred before; one that loses all its words that way goes."""
    left = line_runs.without_repeats(docs).where("n_removed = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                           ).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-equal texts."""
    return docs.join(minhash.near_duplicates(docs).where("not kept"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled to the target weights of sources, languages and topics, with ``repeats``."""
    weights = mixing.mixing_weights(docs).select("doc_id", "kept", "repeats")
    return (docs.join(weights, "doc_id", "left").where("coalesce(kept, true)")
            .select(*docs.columns, F.coalesce("repeats", F.lit(1.0)).alias("repeats")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text: ``doc_id, lang, source, repeats, n_tokens, token_ids``."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    return bpe.encode(docs, ranks).select("doc_id", "lang", "source", "repeats",
                                          F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the shared folder and read by the next."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
