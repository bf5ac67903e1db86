"""The corpus operators against brute force, on small made-up rows with odd ones among them."""

import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockchain.llm import (bpe, itq, language_model, licenses, line_runs, minhash, mixing, suffix_groups, toxicity,
                            weighted_sampling)

WORDS = [f"w{i}" for i in range(40)]


def texts(seed=1, rows=40):
    """Made-up texts: random words, near and exact copies, a null, empty, blank and very long one."""
    draw = random.Random(seed)
    out = [" ".join(draw.choice(WORDS) for _ in range(draw.randint(1, 60))) for _ in range(rows)]
    long = [" ".join(draw.choice(WORDS) for _ in range(150)) for _ in range(4)]
    near = [t.replace(" w1 ", " changed ", 1) for t in long] + [t + " more" for t in long]
    return out + long + near + out[:3] + [None, "", " \n ", "é" * 3000, " ".join(WORDS * 500)]


def frame(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, [(i * 3, t) for i, t in enumerate(texts())]).withColumn("bin", F.lit("clash")).withColumn(
        "line", F.lit(1))


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def smallest_reachable(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            if low[a] != least or low[b] != least:
                low[a] = low[b] = least
                changed = True
    return low


def test_byte_pairs_match_the_library(docs, empty):
    import tiktoken
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["a  b \n c ", "it's\t\tx  ", "ab" * 3000, "日本語 и русский 😀", "x" * 5000]
    rows = docs.select("doc_id", "text").unionByName(frame(docs.sparkSession, [(-i - 1, t) for i, t in enumerate(odd)]))
    for row in bpe.decode(bpe.encode(rows, ranks), ranks).collect():
        text = row["text"] or ""
        assert row["token_ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert bpe.encode(empty, ranks).count() == 0


def test_texts_are_encoded_once_for_all_uses_of_their_ids(spark, scratch):
    frame(spark, [(1, "some text")]).write.parquet(f"{scratch}/documents.parquet")
    plan = bpe.token_digests(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("encoded(text") == 1


def test_forgotten_words_are_encoded_again(monkeypatch):
    """A worker that may keep few words gives the same ids as one that keeps all."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    draw, parts = random.Random(13), []
    for _ in range(6):
        parts.append(pa.array([" ".join(draw.choice("xyzé,") * draw.randint(1, 70) for _ in range(9)) for _ in range(5)]))
    whole = bpe.BytePairEncoder(ranks)
    want = [whole.encode(part).ids.tolist() for part in parts]
    monkeypatch.setattr(bpe, "KEPT_STRETCHES", 20)
    small = bpe.BytePairEncoder(ranks)
    for part, ids in zip(parts, want):
        assert small.encode(part).ids.tolist() == ids
        assert len(small.words) <= 20


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for row in docs.collect():
        words = (row["text"] or "").encode().lower().split()
        size = min(3, len(words))
        sets[row["doc_id"]] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found, low = by_id(minhash.near_duplicates(docs, 3, 85)), smallest_reachable(sets, linked)
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), low[i], low[i] == i) for i in sets}
    assert minhash.near_duplicates(empty).count() == 0


def test_near_duplicates_of_a_crowd(spark):
    """A group of several blocks, made from one text with a few words changed in each copy."""
    draw, base = random.Random(2), [f"b{i}" for i in range(60)]
    rows = []
    for i in range(1300):
        words = list(base)
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(60)] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[i:i + 3]) for i in range(58)} for _, t in rows]
    linked = [(a, b) for a in range(1300) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    low = smallest_reachable(range(1300), linked)
    assert {i: r["component_id"] for i, r in by_id(minhash.near_duplicates(frame(spark, rows), 3, 85)).items()} == low


def test_embeddings_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 16))
    rows = [v.tolist() for v in np.vstack([base, base[:20] + draw.normal(size=(20, 16)) * 0.1, base[:5]])]
    rows += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [], [2.0, 4.1], [-1.0, 2.0], [5.0]]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    unit = np.array(rows[:85]) / np.linalg.norm(rows[:85], axis=1, keepdims=True)
    linked = [(a, b) for a in range(85) for b in range(a) if unit[a] @ unit[b] >= 0.9]
    linked.append((91, 89))  # two vectors of two dimensions
    links = Counter(i for pair in linked for i in pair)
    low = smallest_reachable(range(len(rows)), linked)
    found = {r["vec_id"]: r for r in itq.near_vectors(df, recall=0.9999).collect()}
    assert {i: (r["n_links"], r["component_id"]) for i, r in found.items()} == {
        i: (links[i], low[i]) for i in range(len(rows))}
    assert itq.near_vectors(df.where("false")).count() == 0


def test_embeddings_around_a_common_mean_are_found(spark):
    """Pairs just above the threshold that owe most of their cosine to a direction that all vectors share."""
    draw, pairs = np.random.default_rng(10), 1000
    one, other = draw.normal(size=(2, pairs, 63))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other = 0.69 * one + math.sqrt(1 - 0.69 ** 2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    rows = np.hstack([np.full((2 * pairs, 1), math.sqrt(0.7)), math.sqrt(0.3) * np.vstack([one, other])])
    links = (rows @ rows.T >= 0.9).sum() - len(rows)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    assert itq.near_vectors(df).agg(F.sum("n_links")).first()[0] >= 0.95 * links > 0


def test_line_runs_match_all_runs(spark, empty):
    draw, lines = random.Random(4), ["a b c d e f", "g h", "x", "", "k l m", "p q r s t u", "z y"]
    rows = [(i, "\n".join(draw.choice(lines) for _ in range(draw.randint(1, 7)))) for i in range(60)] + [(60, None), (61, "")]
    seen, want = set(), {}
    for i, text in rows:
        split, gone = (text or "").split("\n"), set()
        for a in range(len(split)):
            for b in range(a + 1, len(split) + 1):
                if sum(len(line.split()) for line in split[a:b]) >= 5:
                    if tuple(split[a:b]) in seen:
                        gone.update(range(a, b))
                    seen.add(tuple(split[a:b]))
        want[i] = "\n".join(line for k, line in enumerate(split) if k not in gone) if gone else text
    assert {i: r["text"] for i, r in by_id(line_runs.without_repeats(frame(spark, rows))).items()} == want
    assert line_runs.without_repeats(empty).count() == 0


def test_short_sentences_and_lines_without_blanks_are_removed(spark):
    """Made-up boilerplate of four words and a long line without blanks; a single common word stays."""
    lines = ["Subscribe to our newsletter.", "本サイトの内容の無断転載を固く禁じます。", "Introduction"]
    rows = [(i, "\n".join(f"{line}\n{i}" for line in lines)) for i in range(3)]
    found = by_id(line_runs.without_repeats(frame(spark, rows)))
    assert found[0]["text"] == rows[0][1]
    assert all(found[i]["text"] == f"{i}\n{i}\nIntroduction\n{i}" for i in (1, 2))


def test_suffix_array_matches_sorting():
    draw = random.Random(5)
    for _ in range(500):
        text = [draw.randint(1, draw.choice([2, 3, 9])) for _ in range(draw.randint(0, 30))] + [0]
        assert suffix_groups.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [1000, 3])
def test_repeated_bytes_match_all_strings(spark, empty, monkeypatch, crowd):
    monkeypatch.setattr(suffix_groups, "CROWD", crowd)
    draw = random.Random(6)
    passage = ["".join(draw.choice("abcé ") for _ in range(n)) for n in (390, 420, 900)]
    rows = [(i, "".join(draw.choice("xyz") for _ in range(draw.randint(0, 300))) + draw.choice(passage)
             + "".join(draw.choice("xyz") for _ in range(200))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "a" * 1000), (63, passage[2][:450] + passage[2][400:])]
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(d[p:p + 400] for d in data.values() for p in range(len(d) - 399))
    want = {}
    for i, d in data.items():
        gone = {q for p in range(len(d) - 399) if count[d[p:p + 400]] > 1 for q in range(p, p + 400)}
        want[i] = (len(gone), sum(q - 1 not in gone for q in gone), bytes(b for q, b in enumerate(d) if q not in gone))
    found = by_id(suffix_groups.without_repeated_bytes(frame(spark, rows)))
    assert {i: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for i, r in found.items()} == want
    assert suffix_groups.without_repeated_bytes(empty).count() == 0


def test_language_model_counts(docs, empty):
    training = docs.where("doc_id % 2 = 0")
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    count = Counter(w for i, t in tokens.items() if i % 2 == 0 for w in t)
    total, types = sum(count.values()), len(count)
    for i, r in by_id(language_model.text_scores(docs, training)).items():
        assert (r["n_tokens"], r["n_known"]) == (len(tokens[i]), sum(count[w] > 0 for w in tokens[i]))
        assert r["base_score"] == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (types + 1)))
                                                    for w in tokens[i]))
        assert r["score"] <= 0
    assert language_model.text_scores(docs, empty).count() == docs.count()


def test_scoring_holds_few_numbers_for_each_token():
    """Memory of a worker on a block of made-up texts, with a model of one page."""
    text = " ".join(f"w{i % 50}" for i in range(999))
    batch = pa.record_batch([pa.array(range(800)), pa.array([text] * 800)], names=["doc_id", "text"])
    keys = np.sort(np.unique(next(language_model.token_blocks(iter([batch])))[1]))
    vocabulary = SimpleNamespace(_path=None, value=(np.array([0]), keys.tobytes(), np.ones(len(keys), np.int64).tobytes()))
    bits = SimpleNamespace(_path=None, value=(np.array([0]), bytes(language_model.PAGE_BITS // 8), b""))
    score = language_model._scored(language_model.Totals(51, 51, 51), [vocabulary], [bits], 1)
    tracemalloc.start()
    try:
        assert sum(len(rows) for rows in score(iter([batch]))) == 800
        assert tracemalloc.get_traced_memory()[1] < 60 * 800_000
    finally:
        tracemalloc.stop()


def test_toxicity_learns_gapped_insults():
    draw = random.Random(7)
    plain = [" ".join(draw.choice(["the", "house", "and", "river", "stands", "near"]) for _ in range(20)) for _ in range(200)]
    rude = [t.replace("near", draw.choice(["blockhead", "nitwit"]), 1) + " nitwit" for t in plain[:60]]
    label = np.repeat([1, 0], [60, 140])
    model = toxicity.fit(rude + plain[60:], label, 0.3)
    odd = toxicity.margins(["a n-itwit there", "the river stands", "", None], model, toxicity.WordValues(model.weights))
    score = model.slope * odd + model.offset
    assert score[0] > 0 > max(score[1:])


def test_toxicity_learns_from_texts_without_blanks():
    draw = random.Random(8)
    plain = ["".join(draw.choice("abcdefghij") for _ in range(120)) for _ in range(200)]
    rude = [t[:60] + "xyzzyxwvvw" + t[60:] for t in plain[:60]]
    model = toxicity.fit(rude + plain[60:], np.repeat([1, 0], [60, 140]), 0.3)
    new = ["".join(draw.choice("abcdefghij") for _ in range(90)) for _ in range(20)]
    found = toxicity.margins([t[:70] + "xyzzyxwvvw" + t[70:] for t in new] + new, model, toxicity.WordValues(model.weights))
    assert np.median(found[:20]) > max(found[20:])


def test_fingerprints_estimate_similarity(docs):
    found = {r["doc_id"]: r["samples"] for r in weighted_sampling.fingerprints(docs, ["doc_id"]).collect()}
    bags = {r["doc_id"]: Counter((r["text"] or "").split() or [""]) for r in docs.collect()}
    assert found.keys() == bags.keys()
    ids, errors = sorted(bags), []
    for a, b in zip(ids, ids[1:]):
        near = sum(x == y for x, y in zip(found[a], found[b])) / weighted_sampling.SAMPLES
        errors.append(near - sum((bags[a] & bags[b]).values()) / max(sum((bags[a] | bags[b]).values()), 1))
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.1


def test_long_texts_without_common_words_are_unlike(spark):
    rows = [(0, " ".join(f"a{i}" for i in range(20_000))), (1, " ".join(f"b{i}" for i in range(9_000)))]
    found = by_id(weighted_sampling.fingerprints(frame(spark, rows), ["doc_id"]))
    assert not any(x == y for x, y in zip(found[0]["samples"], found[1]["samples"]))


def test_edited_texts_and_their_likeness(spark, scratch):
    draw = random.Random(12)
    words = [f"w{i}" for i in range(40)] + ["é", "中文", "\n"]
    rows = [(i * 3, " ".join(draw.choices(words, k=draw.choice([1, 5, 60])))) for i in range(40)]
    rows += [(500, None), (501, ""), (502, "abc"), (503, rows[0][1]), (504, "long " * 30_000 + "tail")]
    frame(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    found = by_id(weighted_sampling.edited_fingerprints(spark, scratch))

    texts = [text or "" for _, text in rows]
    edited = [text[:len(text) - len(text) // 4] + after[:len(text) // 4] for text, after in zip(texts, texts[1:] + texts[:1])]
    alone = by_id(weighted_sampling.fingerprints(frame(spark, list(enumerate(texts + edited))), ["doc_id"]).select(
        "doc_id", weighted_sampling.readable(F.col("samples")).alias("mark")))

    def near(a, b):
        return sum(a[i:i + 8] == b[i:i + 8] for i in range(0, len(a), 8)) / weighted_sampling.SAMPLES

    assert len(found) == len(rows)
    for i, (doc_id, _) in enumerate(rows):
        own, changed, after = (alone[k]["mark"] for k in (i, len(rows) + i, (i + 1) % len(rows)))
        assert found[doc_id].asDict() == {
            "doc_id": doc_id, "n_chars": len(texts[i]), "edited_sha256": hashlib.sha256(edited[i].encode()).hexdigest(),
            "fingerprint": own, "edited_fingerprint": changed, "near_edited": near(own, changed), "near_next": near(own, after)}
    frame(spark, []).write.parquet(f"{scratch}/none/documents.parquet")
    assert weighted_sampling.edited_fingerprints(spark, f"{scratch}/none").count() == 0


def test_next_document_wraps_around(docs):
    rows = {r["doc_id"]: r for r in weighted_sampling.with_next(docs).collect()}
    ids = sorted(rows)
    assert [rows[i]["next_id"] for i in ids] == ids[1:] + ids[:1]
    assert all(rows[i]["next_text"] == rows[rows[i]["next_id"]]["text"] for i in ids)


def test_mixing_reaches_its_targets(spark):
    draw = random.Random(8)
    rows = [(i, "word " * draw.randint(1, 50), draw.choice(["a", "a", "a", "b", None]), draw.choice("xxy"),
             draw.choice("pq")) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    mixed = mixing.mixing_weights(df, damping=0.5)
    weight = F.sum(F.col("n_tokens") * F.col("probability") * F.col("repeats"))
    for name in mixing.DIMENSIONS:
        now = {r[0]: (r[1], r[2]) for r in mixed.groupBy(name).agg(F.sum("n_tokens"), weight).collect()}
        wanted = sum(math.sqrt(n) for n, _ in now.values())
        for n, w in now.values():
            assert w / sum(x for _, x in now.values()) == pytest.approx(math.sqrt(n) / wanted, abs=1e-3)
    assert mixing.mixing_weights(df.where("false")).count() == 0
    size = mixing.mixing_weights(df, damping=0.5, target_tokens=10_000).agg(weight).first()[0]
    assert size == pytest.approx(10_000, rel=1e-3)


def test_no_plan_of_the_mix_spans_several_fits(spark, monkeypatch):
    write, joins = mixing.stored, []

    def counted(df, name):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return write(df, name)

    monkeypatch.setattr(mixing, "stored", counted)
    rows = [(i, "word " * (i % 7 + 1), "aab"[i % 3], "xxxy"[i % 4], "pq"[i % 2]) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    assert mixing.mixing_weights(df).count() == 60
    assert max(joins) <= 2  # damped targets take one join of their own


def test_a_rare_document_hardly_changes_the_mix(spark):
    draw = random.Random(9)
    rows = [(i, "word " * draw.randint(1, 50), draw.choice("aaab"), draw.choice("xxy"), "p") for i in range(3000)]
    columns = "doc_id long, text string, source string, lang string, topic string"
    before, after = (by_id(mixing.mixing_weights(spark.createDataFrame(r, columns)))
                     for r in (rows, rows + [(3000, "three rare words", "new", "x", "p")]))
    assert after[3000]["kept"]
    assert sum(r["kept"] for r in before.values()) > 0.9 * len(rows)
    assert sum(before[i]["kept"] != after[i]["kept"] for i in before) < 0.01 * len(rows)


def test_licenses(spark, empty):
    rows = [(1, "Some words.\nReleased under the MIT License."), (2, "All rights reserved."), (3, None), (4, ""),
            (5, "This work is licensed under the GNU General Public License, version 2."), (6, "Buy a driving licence.")]
    found = {r["doc_id"]: (r["line"], r["license"], r["differences"]) for r in licenses.find_licenses(frame(spark, rows)).collect()}
    assert found == {1: (1, "MIT", ""), 2: (0, "proprietary", ""), 5: (0, "GPL-2.0", "")}
    assert licenses.find_licenses(empty).count() == 0


def test_wrapped_and_neighbouring_licenses():
    known = licenses.Wordings(licenses.TEMPLATES)

    def found(text):
        return [(line, name) for line, name, *_ in known.notices(text)]

    assert found("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and") == [(0, "MIT")]
    assert found("x\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted "
                 "provided that the following conditions are met:") == [(1, "BSD")]
    assert found("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy") == [(0, "MPL-2.0")]
    assert found("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General "
                 "Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your "
                 "option) any later version.") == [(0, "GPL-3.0")]
    assert found("Released under the MIT License. Licensed under the Apache License, Version 2.0.") == [(0, "MIT"), (0, "Apache-2.0")]


@pytest.mark.parametrize("text,name", [
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later "
     "version.", "GPL-2.0"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
     "any later version.", "LGPL-2.1"),
    ("Licensed under the Apache License, Version 1.1.", "Apache-1.1"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\");", "Apache-2.0"),
    ("Released under the ISC License.", "ISC"), ("Licensed under the BSD 3-Clause License.", "BSD-3-Clause"),
    ("Licensed under CC BY 3.0.", "CC-BY-3.0"), ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
])
def test_versions_and_variants_are_told_apart(text, name):
    assert [found for _, found, *_ in licenses.Wordings(licenses.TEMPLATES).notices(text)] == [name]


def test_digest_columns(spark, data_root):
    rows = bpe.token_digests(spark, os.path.join(data_root, "sf0.001")).collect()
    text = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(
        os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text").collect()}
    assert all(r["decoded_sha256"] == hashlib.sha256(text[r["doc_id"]].encode()).hexdigest() for r in rows)
    assert len(rows) == len(text)


def test_texts_are_spread_over_many_tasks(spark):
    # Small texts, some null: merged by their size, they would all come to a few tasks.
    docs = spark.createDataFrame([(i, None if i % 7 == 0 else f"text {i}") for i in range(400)], "doc_id long, text string")
    rows = weighted_sampling.with_next(docs).select("*", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.doc_id, r.next_id, r.next_text) for r in rows) == [
        (i, (i + 1) % 400, "" if (i + 1) % 400 % 7 == 0 else f"text {(i + 1) % 400}") for i in range(400)]
    assert len({r.task for r in rows}) > int(spark.conf.get("spark.sql.shuffle.partitions"))
