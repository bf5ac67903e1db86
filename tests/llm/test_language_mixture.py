"""Languages of texts: held-out accuracy, mixtures and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from stockchain.llm import language_mixture as lm
from stockchain.llm.corpus import documents, held_out


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = lm.document_languages(spark, folder).join(documents(spark, folder).select("doc_id", "lang"), "doc_id")
    judged = found.where("held_out and lang is not null")
    right, total = judged.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right / total > 0.95
    assert found.where("score < 0 or score > 1 or score is null").isEmpty()


def test_mixtures_and_odd_texts(spark, data_root):
    docs = documents(spark, os.path.join(data_root, "sf0.01"))
    model = lm.learn(docs.where(~held_out(F.col("doc_id"), 5)))
    long = docs.where(held_out(F.col("doc_id"), 5) & (F.length("text") > 1000))
    texts = {lang: long.where(F.col("lang") == lang).first().text[:1000] for lang in ("en", "de")}
    # Mixed and odd rows made up for this test.
    rows = [(1, texts["en"] + "\n" + texts["de"]), (2, texts["en"]), (3, None), (4, ""), (5, "12 + 3! \U0001f600"), (6, "x"),
            (7, texts["de"] * 800), (8, "北京" * 5000), (2, texts["en"])]
    got = {}
    table = spark.createDataFrame([(*r, "zz") for r in rows], "doc_id long, text string, lang_pred string")
    for r in lm.languages_of(table, model).collect():
        assert r.doc_id not in got or got[r.doc_id] == r
        got[r.doc_id] = r
    assert {"en", "de"} <= set(got[1].languages) and min(got[1].languages[k] for k in ("en", "de")) > 0.3
    assert got[2].lang_pred == "en" and got[7].lang_pred == "de" and got[2].languages["en"] > 0.9
    assert all((got[i].lang_pred, got[i].score, got[i].languages) == ("und", 0.0, {}) for i in (3, 4, 5))
    assert got[6].lang_pred in model.languages and got[8].lang_pred in model.languages
    assert abs(sum(got[1].languages.values()) - 1) < 1e-9


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = lm.learn(empty)
    assert model.languages == []
    assert tuple(lm.languages_of(empty, model).first()) == (1, "und", 0.0, {})
    assert lm.languages_of(empty.limit(0), model).isEmpty()


def test_runs_keep_to_their_text():
    runs = lm.letter_runs(["ab c", None, "1", "d" * 20])
    assert runs.text.tolist() == [0, 0, 3, 3] and np.diff(runs.starts, append=len(runs.grams)).tolist() == [2, 1, 16, 4]
    assert (lm.letter_runs(["ab c"]).grams == runs.grams[:3]).all()
