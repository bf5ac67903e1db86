"""License notices in documents, found by conditional compression.

A notice may run over several lines, so texts are read as words.  Each passage around a word that points to a license is
compressed with every known wording as the dictionary.  The wordings are tried in the order of what they save, and one is
confirmed when nearly all its words stand there in order and those that tell versions and variants apart are the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from stockchain.llm.corpus import documents

_BY_NAME = ("This work is licensed under the {}, version {}.", "{} version {} as published by the Free Software Foundation",
            "{} Version {}")
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the "
        "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike"}
#: Usual wordings of notices, by license.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License.",
                   "Apache License Version 2.0, January 2004"],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1.", "The Apache Software License, Version 1.1"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.", "Released under the BSD License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
            "of the Software."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0"],
    "proprietary": ["All rights reserved."],
} | {
    f"{short}-{version}": [text.format(name, version.removesuffix(".0")) for text in (*_BY_NAME, _GNU)]
    for short, name, versions in (("GPL", "GNU General Public License", ("2.0", "3.0")),
                                  ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
                                  ("AGPL", "GNU Affero General Public License", ("3.0",))) for version in versions
} | {
    f"CC-{short}-{version}": [f"Licensed under CC {short} {version}.",
                              f"This work is licensed under a Creative Commons {name} {version} International License.",
                              f"This work is licensed under a Creative Commons {name} {version} Unported License.",
                              f"Creative Commons {name} {version} International Public License"]
    for short, name in _CREATIVE.items() for version in ("3.0", "4.0")
}
#: Words that tell licenses of one family apart; so does every word with a digit.
VARIANTS = re.compile(r"[0-9]|^(?:lesser|library|affero|apache|bsd|isc|mit|mozilla|cc|by(?:-[a-z-]+)?|attribution[a-z-]*)$")
#: Every wording needs a word that matches.
CUES = re.compile(r"licen[cs]|reserved|permission|redistribut", re.IGNORECASE)
COMMENT_MARKS = re.compile(r"^\s*(?:[*#;%]+|//+|/\*+|--+)\s")
LEAST_SHARE = 0.85


def telling(words: list[str]) -> list[str]:
    """The words, without punctuation around them, that tell versions and variants of a license apart."""
    bare = (word.strip(".,;:()\"'") for word in words)
    return [word for word in bare if VARIANTS.search(word)]


class Notice(NamedTuple):
    """A confirmed wording: its words in the text, the license, the share of the compressed size saved, and changes."""

    first: int
    last: int
    license: str
    saved: float
    differences: str


class Wordings:
    """The known wordings, each with a compressor that has it as its dictionary."""

    def __init__(self, templates: dict[str, list[str]]):
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.known = []
        for name, text in ((name, text) for name, texts in templates.items() for text in texts):
            words = text.split()
            cues = [i for i, word in enumerate(words) if CUES.search(word)]
            if not cues:
                raise ValueError(f"no word of this wording points to a license: {text}")
            self.known.append((name, words, [w.lower() for w in words], cues, zstandard.ZstdCompressor(
                level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
                    text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))))
        self.match = lru_cache(maxsize=50_000)(self._match)

    def saving(self, number: int, passage: bytes, size: int) -> float:
        """Share of the compressed ``size`` of a passage that wording ``number`` saves as its dictionary."""
        return (size - len(self.known[number][4].compress(passage))) / size

    def _match(self, number: int, words: tuple[str, ...]) -> Notice | None:
        """Wording ``number`` in ``words``, if it is there."""
        name, wording, low, _, _ = self.known[number]
        found = [w.lower() for w in words]
        steps = SequenceMatcher(None, low, found, False).get_opcodes()
        if sum(b - a for kind, a, b, _, _ in steps if kind == "equal") < LEAST_SHARE * len(wording):
            return None
        if steps[0][0] == "insert":
            steps = steps[1:]
        if steps[-1][0] == "insert":
            steps = steps[:-1]
        # Words around the notice are no part of a change at its ends.
        kind, a, b, c, d = steps[0]
        if kind == "replace":
            steps[0] = kind, a, b, max(c, d - (b - a)), d
        kind, a, b, c, d = steps[-1]
        if kind == "replace":
            steps[-1] = kind, a, b, c, min(d, c + (b - a))
        first, last = steps[0][3], steps[-1][4]
        if telling(low) != telling(found[first:last]):
            return None
        data = " ".join(words[first:last]).encode()
        saved = self.saving(number, data, len(self.plain.compress(data)))
        if saved <= 0:
            return None
        return Notice(first, last, name, saved, "; ".join(
            f"{' '.join(wording[a:b])} -> {' '.join(words[c:d])}" for kind, a, b, c, d in steps if kind != "equal"))

    def ranked(self, words: list[str], place: int) -> list[tuple[float, int, int, tuple[str, ...]]]:
        """Wordings that may stand around a word, those that save most first: minus the bytes saved, number, where the
        passage begins, and its words."""
        found = []
        for number, (_, wording, low, cues, _) in enumerate(self.known):
            slack = len(wording) // 6 + 1
            for cue in cues:
                begin = max(place - cue - slack, 0)
                near = tuple(words[begin:max(place - cue + len(wording) + slack, 0)])
                if len({w.lower() for w in near}.intersection(low)) >= LEAST_SHARE * len(set(low)) - slack:
                    passage = " ".join(near).encode()
                    size = len(self.plain.compress(passage))
                    found.append((-self.saving(number, passage, size) * size, number, begin, near))
        return sorted(found)

    def notices(self, text: str | None) -> list[tuple[int, str, float, str]]:
        """Line, license, share saved and differences of every notice in ``text``, in order."""
        if not text or not CUES.search(text):
            return []
        words, lines = [], []
        for number, line in enumerate(text.split("\n")):
            part = COMMENT_MARKS.sub("", line).split()
            words += part
            lines += [number] * len(part)
        found = set()
        for place in (i for i, word in enumerate(words) if CUES.search(word)):
            for _, number, begin, near in self.ranked(words, place):
                match = self.match(number, near)
                if match and begin + match.first <= place < begin + match.last:
                    found.add(match._replace(first=begin + match.first, last=begin + match.last))
                    break
        chosen: list[Notice] = []
        for notice in sorted(found, key=lambda n: (-n.saved * (n.last - n.first), n)):
            if all(notice.last <= n.first or n.last <= notice.first for n in chosen):
                chosen.append(notice)
        return [(lines[n.first], *n[2:]) for n in sorted(chosen)]


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """``doc_id, line, license, saved, differences``, a row for every notice found in the texts of ``docs``.

    ``line`` is where the notice begins and counts from 0, ``saved`` is the share of the compressed size that the wording saves, and ``differences``
    lists changed words (empty for the exact wording).  Null and empty texts give no row.
    """
    known = templates or TEMPLATES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wordings = Wordings(known)
        for batch in batches:
            found = [(doc_id, *match) for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                                                    batch.column("text").to_pylist())
                     for match in wordings.notices(text)]
            yield pa.record_batch([pa.array([f[i] for f in found], kind) for i, kind in enumerate(
                (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.string()))],
                names=["doc_id", "line", "license", "saved", "differences"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, line long, license string, saved double, differences string")


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all ``documents``."""
    return find_licenses(documents(spark, tables_dir))
