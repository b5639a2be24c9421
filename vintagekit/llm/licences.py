"""Licence notices found by a trained paragraph classifier and confirmed against templates.

A sparse multinomial logistic regression on word pairs and words names the licence family of a
paragraph. It is trained on varied copies of the templates below and on paragraphs of the corpus
that match none of them; the probability a family must reach is calibrated on rows kept out of the
training. A prediction counts as confirmed if the paragraph also contains most of one of the
family's templates in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.session import ship_package

#: Short notices by licence family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later", "GPLv3", "GPLv2",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License.", "SPDX-License-Identifier: LGPL-2.1-only"],
    "BSD": [
        "Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "CC BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International", "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International", "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International", "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": ["Released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal."],
    "Proprietary": ["All rights reserved.", "Copyright 2020. All rights reserved. No part of this publication may be reproduced without permission."],
}
#: Paragraphs with one of these may be notices and don't teach the classifier what is none.
ANCHOR = re.compile(r"licen[sc]|lizen[sz]|permission|permitted|cc0|cc by|creative commons|gpl|all rights reserved")
WORD = re.compile(r"\w+")
#: Paragraphs of the corpus, at most, that teach the classifier what is no notice.
BACKGROUND_PARAGRAPHS = 2_000
CONFIRMED_SIMILARITY = 0.8
#: Characters of a line up to which it is judged as a whole, and between parts of one notice in a longer one.
SHORT_LINE = 400
NOTICE_GAP = 40


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def template_similarity(words: list[str], family: str) -> float:
    """The largest share of a template's words that stand in ``words`` in order."""
    best = 0.0
    for template in map(_words, TEMPLATES[family]):
        same = sum(b.size for b in SequenceMatcher(None, template, words, autojunk=False).get_matching_blocks())
        best = max(best, same / len(template))
    return best


class NoticeClassifier:
    """Logistic regression over the words and word pairs of the templates."""

    def __init__(self, background: list[str], seed: int = 7):
        self.families = [*TEMPLATES, "unknown"]
        names = sorted({f for ts in TEMPLATES.values() for t in ts for f in self.features(_words(t))})
        self.columns = {f: i for i, f in enumerate(names)}
        rng, rows, labels = np.random.default_rng(seed), [], []
        filler = [w for p in background for w in _words(p)][:20_000] or ["the"]
        for k, templates in enumerate(TEMPLATES.values()):
            for t in map(_words, templates):
                for _ in range(40):  # words lost, and other words around
                    kept = [w for w in t if rng.random() > 0.05]
                    around = [filler[i] for i in rng.integers(0, len(filler), rng.integers(0, 12))]
                    cut = int(rng.integers(0, len(around) + 1))
                    rows.append(around[:cut] + kept + around[cut:])
                    labels.append(k)
        everything = [w for ts in TEMPLATES.values() for t in ts for w in _words(t)]
        for p in background:
            rows += [_words(p)[:400], [everything[i] for i in rng.integers(0, len(everything), 8)]]
            labels += [len(TEMPLATES)] * 2
        x, y = np.stack([self.vector(r) for r in rows]), np.array(labels)
        out = rng.random(len(y)) < 0.2  # kept out for calibration
        self.weights = self.fit(x[~out], y[~out])
        chance = self.probabilities(x[out])[:, :-1].max(axis=1, initial=0)
        strangers = chance[y[out] == len(TEMPLATES)]
        self.threshold = max(0.5, float(np.quantile(strangers, 0.999)) if len(strangers) else 0.5)
        self.pairs = {tuple(f.split(" ")) for f in names if " " in f}
        self.telling = {f for f in names if " " not in f and self.probabilities(self.vector([f])[None])[0, :-1].max() >= self.threshold}

    @staticmethod
    def features(words: list[str]) -> set[str]:
        return {*words, *map(" ".join, zip(words, words[1:]))}

    def vector(self, words: list[str]) -> np.ndarray:
        v = np.zeros(len(self.columns) + 1)
        v[-1] = 1
        v[[self.columns[f] for f in self.features(words) if f in self.columns]] = 1
        return v

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 1_500, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
        self.weights, wanted = np.zeros((x.shape[1], len(self.families))), np.eye(len(self.families))[y]
        balance = (1 / np.bincount(y, minlength=len(self.families)).clip(1))[y][:, None] * len(y) / len(self.families)
        for _ in range(steps):
            slope = x.T @ ((self.probabilities(x) - wanted) * balance) / len(y)
            self.weights = self.weights - rate * (slope + decay * self.weights)
        return self.weights

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def notices(self, text: str | None) -> list[dict]:
        """The notices among the paragraphs (lines) of a text."""
        found, start = [], 0
        for line in (text or "").split("\n"):
            last = None
            for a, b, words, around in self.passages(line):
                p = self.probabilities(self.vector(words)[None])[0]
                k = int(p[:-1].argmax())
                if p[k] < self.threshold:
                    continue
                likeness = template_similarity(around, self.families[k])
                if last and last["family"] == self.families[k] and start + a - last["end"] <= NOTICE_GAP:
                    last |= {"probability": max(last["probability"], float(p[k])), "similarity": max(last["similarity"], likeness), "end": start + b}
                else:
                    last = {"family": self.families[k], "probability": float(p[k]), "similarity": likeness, "start": start + a, "end": start + b}
                    found.append(last)
                last["confirmed"] = last["similarity"] >= CONFIRMED_SIMILARITY
            start += len(line) + 1
        return found

    def passages(self, line: str) -> Iterator[tuple[int, int, list[str], list[str]]]:
        """What may be a notice: its place, its words, and those to compare with the templates.

        A short line counts as a whole if it has a word pair of a template or a word that tells a family
        by itself. Of a long one each chain of such pairs counts, and is compared with its surroundings.
        """
        words = _words(line)
        linked = [pair in self.pairs for pair in zip(words, words[1:])]
        if not any(linked) and self.telling.isdisjoint(words):
            return
        if len(line) <= SHORT_LINE:
            yield 0, len(line), words, words
            return
        places = [(m.start(), m.end(), m.group().lower()) for m in WORD.finditer(line)]
        first = 0
        for i, (_, end, word) in enumerate(places):
            if i + 1 < len(places) and (places[i][2], places[i + 1][2]) in self.pairs:
                continue
            if i > first or word in self.telling:
                a = places[first][0]
                yield a, end, [w for *_, w in places[first:i + 1]], _words(line[max(0, a - 80):end + 160])
            first = i + 1


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``notices`` of every row: family, probability, template similarity, whether it is confirmed, and place (characters).

    Null, empty and notice-free texts have an empty list. Repeated rows come back as often as given.
    """
    spark = docs.sparkSession
    ship_package(spark)
    lines = (docs.select(F.element_at(F.split(text_col, "\n"), 1).alias("p")).where(F.length("p").between(20, 2_000))
             .orderBy(F.xxhash64("p"), "p").limit(BACKGROUND_PARAGRAPHS).collect())
    strangers = [r.p for r in lines if not ANCHOR.search(r.p.lower())]
    model = spark.sparkContext.broadcast(NoticeClassifier(strangers))
    kind = docs.schema[id_col].dataType.simpleString()
    notice = "array<struct<family: string, probability: double, similarity: double, confirmed: boolean, start: int, end: int>>"
    notice_type = pa.list_(pa.struct([("family", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64()),
                                      ("confirmed", pa.bool_()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.value.notices(t.as_py()) for t in batch.column(1)], notice_type)
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["id", "notices"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, notices {notice}").withColumnRenamed("id", id_col)
