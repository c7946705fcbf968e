"""Find licence notices in the paragraphs of documents and name their licence family.

A softmax regression over hashed words and word pairs scores every paragraph (line) for
each family and for "no known licence". It learns from the usual names of the licences in
the usual phrases, from damaged copies of their openings, and from a bounded sample of
paragraphs of the corpus that resemble no notice. Its probabilities are calibrated on rows
set aside, so a paragraph counts as a notice when a licence is more likely than none, and
when it also shares most of its word pairs with a name or notice of the family found.

NULL, empty and blank texts have no notices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, slices, word_hashes
from quarry.sources.tables import table_path

#: Names of each licence family as notices write them. The first is its SPDX identifier.
NAMES = {
    "MIT": ["MIT", "the MIT License", "the MIT license (MIT)", "the Expat License"],
    "Apache-2.0": ["Apache-2.0", "the Apache License, Version 2.0", "the Apache 2.0 license", "Apache License 2.0"],
    "GPL": ["GPL-3.0-or-later", "GPL-2.0-only", "the GNU General Public License, version 3", "the GNU General Public License, version 2 or later",
            "the GNU GPL v3", "the GPLv3"],
    "LGPL": ["LGPL-2.1-or-later", "LGPL-3.0-only", "the GNU Lesser General Public License, version 3",
             "the GNU Lesser General Public License, version 2.1", "the GNU LGPL v3", "the LGPLv3"],
    "AGPL": ["AGPL-3.0-or-later", "the GNU Affero General Public License, version 3", "the GNU AGPL v3", "the AGPLv3"],
    "BSD": ["BSD-3-Clause", "BSD-2-Clause", "the BSD 3-Clause License", "the BSD 2-Clause License", "the BSD license"],
    "MPL-2.0": ["MPL-2.0", "the Mozilla Public License, version 2.0", "the Mozilla Public License, v. 2.0", "the MPL 2.0"],
    "ISC": ["ISC", "the ISC License", "the ISC license (ISC)"],
    "EPL-2.0": ["EPL-2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0"],
    "Unlicense": ["Unlicense", "the Unlicense"],
    "CC-BY": ["CC-BY-4.0", "CC BY 4.0", "a Creative Commons Attribution 4.0 International License",
              "the Creative Commons Attribution License"],
    "CC-BY-SA": ["CC-BY-SA-4.0", "CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License",
                 "the Creative Commons Attribution-ShareAlike License"],
    "CC-BY-NC": ["CC-BY-NC-4.0", "CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License",
                 "the Creative Commons Attribution-NonCommercial License"],
    "CC0": ["CC0-1.0", "CC0 1.0", "the Creative Commons Zero license", "the CC0 1.0 Universal Public Domain Dedication"],
}
#: Ways in which notices bring up a licence.
PHRASES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This project is licensed under the terms of {}.",
           "Distributed under {}.", "Text is available under {}.", "The source code is made available under {}; see the LICENSE file.",
           "SPDX-License-Identifier: {}", "License: {}"]
#: Openings of the licence texts and of the notices that they recommend.
OPENINGS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation"],
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
}
#: Sentences in the same words that name no family.
OTHER_NOTICES = ["All rights reserved.", "Licensed under a commercial license.", "This work is licensed to the public.",
                 "Released under the terms of our agreement.", "See the license for details.", "Licensed under the Example License.",
                 "The new license was released by the public office.", "This program is free of charge for members.",
                 "License: unknown", "The text is available in the library.", "SPDX-License-Identifier: LicenseRef-Proprietary"]

BUCKETS = 1 << 13
TEXT_SLICE = 2 << 20
_PLAIN = bytes(b if b >= 128 or b == 10 or chr(b).isalnum() else 32 for b in range(256))  # punctuation ends words


class Paragraphs:
    """Hashed words and word pairs of the non-blank lines of some texts."""

    def __init__(self, texts: Sequence[bytes | None]):
        lines = [t.translate(_PLAIN).split(b"\n") if t else [] for t in texts]
        words, counts = word_hashes([x for own in lines for x in own])
        text = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
        line = np.concatenate([np.arange(len(x)) for x in lines]) if lines else text
        self.text, self.line, self.counts = text[counts > 0], line[counts > 0], counts[counts > 0]
        self.starts = np.cumsum(self.counts) - self.counts
        self.words = words
        self.pairs = mix(words * np.uint64(3) + np.append(words[1:], np.uint64(0)))
        self.pairs[self.starts + self.counts - 1] = 0  # the last word of a line begins no pair

    def pair_set(self, i: int) -> set[int]:
        """Word pairs of a line; a single word stands for itself."""
        at, n = self.starts[i], self.counts[i]
        return set((self.pairs[at:at + n - 1] if n > 1 else self.words[at:at + 1]).tolist())

    def joint(self, i: int) -> set[int]:
        """The word pair where a line meets the next."""
        at = self.starts[i + 1]
        return set(mix(self.words[at - 1:at] * np.uint64(3) + self.words[at:at + 1]).tolist())

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """For each line, the weights of its words and pairs, divided by the root of its length. Bucket 0 is no pair."""
        if not len(self.counts):
            return np.zeros((0, weights.shape[1]), dtype=np.float32)
        each = weights[_bucket(self.words)] + np.where(self.pairs[:, None] > 0, weights[_bucket(self.pairs)], 0)
        return np.add.reduceat(each, self.starts) / np.sqrt(self.counts)[:, None]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


class Finding(NamedTuple):
    text: int
    paragraph: int
    family: str
    probability: float
    similarity: float


def notices(phrases: Sequence[str] = PHRASES) -> list[tuple[str, str, int]]:
    """(family, notice, number of the phrase) for every name of a family in every phrase, and for the openings (-1)."""
    named = [(f, phrase.format(name), i) for f, names in NAMES.items() for name in names for i, phrase in enumerate(phrases)]
    return named + [(f, text, -1) for f, texts in OPENINGS.items() for text in texts]


class LicenseModel:
    """Fitted on notices in some ``phrases`` and on paragraphs (bytes) that hold no notice, or hardly any."""

    def __init__(self, corpus: Sequence[bytes], confirm: float = 0.7, phrases: Sequence[str] = PHRASES, steps: int = 150,
                 rate: float = 0.5):
        self.families, self.confirm = sorted(NAMES), confirm
        known = [(f, text.lower().encode(), i) for f, text, i in notices(phrases)]
        compared = [(f, name.lower().encode()) for f in self.families for name in NAMES[f] if len(_words(name)) > 1]
        compared += [(f, phrase.format(name).lower().encode()) for f in self.families for name in NAMES[f] if len(_words(name)) == 1
                     for phrase in ("under {}", "license {}", "identifier {}", "of {}")]
        compared += [(f, text) for f, text, i in known if i < 0]
        shapes = Paragraphs([t for _, t in compared])
        self.templates = {f: [shapes.pair_set(i) for i, (g, _) in enumerate(compared) if g == f] for f in self.families}
        rng = np.random.default_rng(11)
        rows, labels = [t for _, t, _ in known], [self.families.index(f) for f, _, _ in known]
        for f, text in [(f, t.lower().encode()) for f, texts in OPENINGS.items() for t in texts] * 12:  # copies with words missing
            words = np.array(text.split())
            rows.append(b" ".join(words[rng.random(len(words)) > 0.12]))
            labels.append(self.families.index(f))
        plain = Paragraphs([x.lower() for x in corpus])
        alike = [max(self.similarity(plain.pair_set(i), f) for f in self.families) > 0.4 for i in range(len(plain.counts))]
        none = [corpus[i].lower().replace(b"\n", b" ") for i in np.setdiff1d(np.arange(len(corpus)), plain.text[alike])]
        none += [x.lower().encode() for x in OTHER_NOTICES] * 12
        texts = Paragraphs(rows + none)
        label = np.array(labels + [len(self.families)] * len(none))[texts.text]
        x = np.zeros((len(texts.counts), BUCKETS), dtype=np.float32)
        row = np.repeat(np.arange(len(texts.counts)), texts.counts)
        np.add.at(x, (row, _bucket(texts.words)), 1)
        np.add.at(x, (row[texts.pairs > 0], _bucket(texts.pairs[texts.pairs > 0])), 1)
        x /= np.sqrt(texts.counts)[:, None]
        goal = np.eye(len(self.families) + 1, dtype=np.float32)[label]
        weight = (goal / np.maximum(goal.sum(axis=0), 1)).sum(axis=1, keepdims=True) / goal.shape[1]  # every class counts the same
        aside = rng.random(len(x)) < 0.2
        aside[:len(known)] = [i % 3 == 1 for _, _, i in known]  # whole phrases, since new notices are worded anew
        weights = _fit(x[~aside], goal[~aside], weight[~aside], steps, rate)
        self.scale = self._calibrate(x[aside] @ weights, label[aside])
        self.weights = _fit(x, goal, weight, steps, rate)

    def _calibrate(self, scores: np.ndarray, label: np.ndarray) -> float:
        """The factor for all scores (temperature) under which the classes of rows set aside are most likely. Rows with and
        without a licence weigh the same."""
        if not len(label):
            return 1.0
        none = label == len(self.families)
        weight = np.where(none, 1 / max(none.sum(), 1), 1 / max((~none).sum(), 1))
        right = np.arange(len(label)), label
        return max(np.geomspace(0.25, 16, 25).tolist(), key=lambda f: float(weight @ np.log(_softmax(scores * f)[right] + 1e-12)))

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """Calibrated probability of each family, and last of no known licence."""
        return _softmax(sums * self.scale)

    def similarity(self, pairs: set[int], family: str) -> float:
        """Largest share of word pairs that a paragraph has in common with a name or notice (of the shorter of the two)."""
        return max(len(pairs & t) / min(len(pairs), len(t)) if len(pairs) * 3 >= len(t) else 0 for t in self.templates[family])

    def find(self, texts: Sequence[bytes | None]) -> list[Finding]:
        """Notices in texts given in lower case. A notice is a line, or two neighbouring lines that name a licence only together;
        lines of one family that touch are one notice, named by its first line."""
        lines = Paragraphs(texts)
        sums = lines.sums(self.weights)
        found: dict[int, tuple[int, str, float, float]] = {}  # first row: last row, family, probability, similarity

        def keep(rows: np.ndarray, chance: np.ndarray, size: int) -> None:
            for i, own in zip(rows.tolist(), chance):
                family = self.families[int(own[:-1].argmax())]
                alike = self.similarity(set().union(*(lines.pair_set(i + k) for k in range(size)), lines.joint(i) if size > 1 else ()), family)
                if alike >= self.confirm:
                    found[i] = (i + size - 1, family, float(own[:-1].max()), alike)

        chance = self.chances(sums)
        likely = np.flatnonzero(chance[:, -1] < 0.5)
        keep(likely, chance[likely], 1)
        free = np.ones(len(sums), dtype=bool)
        free[list(found)] = False
        first = np.flatnonzero(free[:-1] & free[1:] & (lines.text[:-1] == lines.text[1:]) & (lines.line[:-1] + 1 == lines.line[1:]))
        root = np.sqrt(lines.counts)[:, None]
        both = (sums[first] * root[first] + sums[first + 1] * root[first + 1]) / np.sqrt(lines.counts[first] + lines.counts[first + 1])[:, None]
        chance = self.chances(both)
        likely = np.flatnonzero(chance[:, -1] < 0.5)
        keep(first[likely], chance[likely], 2)

        out: list[Finding] = []
        last = -2
        for i, (end, family, likelihood, alike) in sorted(found.items()):
            touches = out and out[-1].text == lines.text[i] and out[-1].family == family and lines.line[i] <= lines.line[last] + 1
            if not touches:
                out.append(Finding(int(lines.text[i]), int(lines.line[i]), family, likelihood, alike))
            elif likelihood > out[-1].probability:
                out[-1] = out[-1]._replace(probability=likelihood, similarity=alike)
            last = max(end, last)
        return out


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_PLAIN).split()


def _fit(x: np.ndarray, goal: np.ndarray, weight: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Weights of a softmax regression, by gradient steps with momentum."""
    weights, speed = np.zeros((x.shape[1], goal.shape[1]), dtype=np.float32), 0
    for _ in range(steps):
        speed = 0.9 * speed + rate * (x.T @ ((goal - _softmax(x @ weights)) * weight) - 1e-5 * weights)
        weights = weights + speed
    return weights


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True, initial=-np.inf)) if len(x) else x
    return e / e.sum(axis=1, keepdims=True) if len(x) else x


def fit_licenses(docs: DataFrame, sample: int = 2000, text: str = "text") -> LicenseModel:
    """A model whose paragraphs without a licence are the second lines of about ``sample`` texts, chosen by a hash of the text
    (the only line of shorter texts). The driver holds that sample alone."""
    lines = F.split(text, "\n")
    drawn = docs.where(F.length(text) > 0).select(
        F.xxhash64(text).alias("draw"), F.substring(F.coalesce(F.get(lines, F.lit(1)), F.get(lines, F.lit(0))), 1, 1000).alias("line"))
    upto = min(int(2 * sample / max(drawn.count(), 1) * (1 << 64)) - (1 << 63), (1 << 63) - 1)
    rows = drawn.where(F.col("draw") <= F.lit(upto)).distinct().orderBy("draw", "line").limit(sample).collect()
    return LicenseModel([r["line"].encode() for r in rows])


def find_licenses(docs: DataFrame, model: LicenseModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice: ``key``, ``paragraph`` (line number from 0), ``family``, ``probability`` and ``similarity`` to the
    closest notice of the family."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of BUCKETS rows

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(pc.binary_length(batch.column(1)).fill_null(0).to_pylist(), TEXT_SLICE):
                found = shared.value.find(batch.column(1)[part].to_pylist())
                _, paragraph, family, chance, alike = zip(*found) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part].take(pa.array([f.text for f in found], pa.int64())), pa.array(paragraph, pa.int64()),
                     pa.array(family, pa.string()), pa.array(chance, pa.float64()), pa.array(alike, pa.float64())],
                    names=[key, "paragraph", "family", "probability", "similarity"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.lower(text).cast("binary")).mapInArrow(
        search, f"`{key}` {kind}, paragraph bigint, family string, probability double, similarity double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return find_licenses(docs, fit_licenses(docs))
