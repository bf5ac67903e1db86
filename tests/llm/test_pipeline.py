"""The corpus pipeline: every stage on what the one before it kept."""

import os

import pytest

import corpus_pipeline
from stockchain.llm import bpe
from stockchain.llm.corpus import documents


@pytest.fixture(scope="module")
def steps(spark, data_root):
    """Rows after each stage, with repeated, near and odd documents of small tables."""
    folder = os.path.join(data_root, "odd")
    found, docs = [], documents(spark, folder).cache()
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder).cache()
        found.append((name, docs, after))
        docs = after
    return found


def test_stages_keep_documents_and_columns(steps):
    for name, before, after in steps:
        ids, left = ({r.doc_id for r in df.select("doc_id").collect()} for df in (before, after))
        assert left <= ids and len(left) >= 0.5 * len(ids) > 0, name
        if name != "byte-pair encoding":
            assert set(before.columns) <= set(after.columns), name


def test_tokens_give_the_kept_texts_back(steps):
    _, before, after = steps[-1]
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    texts = {r.doc_id: (r.text or "").encode() for r in before.collect()}
    assert {r.doc_id: bytes(r.decoded) for r in bpe.decode(after, ranks).collect()} == texts


def test_texts_are_cut_once_for_the_filter_on_what_is_left(spark):
    line = "a line of six whole words"
    docs = spark.createDataFrame([(1, f"{line}\nrest", "en", "web", 30), (2, line, "en", "web", 25)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [(r.doc_id, r.text) for r in left.collect()] == [(1, f"{line}\nrest")]


def test_no_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = documents(spark, folder).where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
