"""Token alignment against a plain comparison of all token pairs of each text."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockchain.llm import token_alignment as ta

# Texts made up for this test: repeated rows, odd white space, several scripts, special-token strings, long runs.
TEXTS = [None, "", " ", "plain words of a text", "plain words of a text", "Straße: 北京 \U0001f600 naïve\n\n  x",
         "<|endoftext|> is text, <s> too", "▁under", "a" * 3000, " \t\n" * 40, "ends ", "tab\tand\x00null", "é é"]


def plain(texts, folder):
    a_side = Tokenizer.from_file(os.path.join(folder, ta.BYTE_VOCABULARY))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, ta.PIECE_VOCABULARY))
    symbols = ta.byte_symbols()
    rows = []
    for text in texts:
        sides = []
        for side in "ab" if text else "":
            ids = (a_side.encode(f" {text}", add_special_tokens=False).ids if side == "a" else b_side.encode(text))
            at, spans, data = 0, [], b""
            for i in ids:
                piece = a_side.id_to_token(i) if side == "a" else b_side.id_to_piece(i)
                token = (bytes(symbols[c] for c in piece) if side == "a" else
                         bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode())
                spans.append((at, at + len(token), i))
                at, data = at + len(token), data + token
            sides.append((spans, data == f" {text}".encode()))
        good = len(sides) == 2 and sides[0][1] and sides[1][1]
        a, b = (sides[0][0], sides[1][0]) if good else ([], [])
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        ends, groups, low = sorted({x[1] for x in a} & {y[1] for y in b}), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(t[2]) for t in side if low < t[1] <= end) for side in (a, b)))
            low = end
        rows.append((len(a), len(b), groups, links))
    docs = Counter(pair for row in rows for pair in set(row[3]))
    most = {}
    for (first, _), n in docs.items():
        most[first] = max(most.get(first, 0), n)
    return [(a, b, len(groups), len(links), sum(docs[p] == most[p[0]] for p in links), sum(docs[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in rows]


@pytest.mark.parametrize("block,part", [(ta.BLOCK_CHARACTERS, ta.PART_CHARACTERS), (60, 20)])
def test_equals_all_pairs(spark, monkeypatch, block, part):
    folder = os.environ["TOKENIZER_DIR"]
    monkeypatch.setattr(ta, "BLOCK_CHARACTERS", block)
    monkeypatch.setattr(ta, "PART_CHARACTERS", part)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string")
    with open(os.path.join(folder, ta.BYTE_VOCABULARY), encoding="utf-8") as a, \
            open(os.path.join(folder, ta.PIECE_VOCABULARY), "rb") as b:
        files = a.read(), b.read()
    got = {r.doc_id: tuple(r)[1:] for r in ta.token_alignment(docs, *files).collect()}
    want = plain(TEXTS, folder)
    assert {i: row for i, row in enumerate(want)} == got
    assert sum(row[0] > 0 for row in want) >= 7
    assert ta.token_alignment(docs.limit(0), *files).collect() == []
