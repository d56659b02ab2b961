"""Finding licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression over word n-grams names the licence family of a
paragraph. It is trained on varied forms of the notices below and on
paragraphs of the corpus, which form the unknown class; held-out paragraphs
calibrate its probabilities and set the level under which a paragraph stays
unknown. A prediction counts only if enough of one of the family's notices is
really in the paragraph.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_input
from .tables import drawn

# Usual wordings of public licence notices, by family.
NOTICES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS.',
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Dedicated to the public domain under CC0 1.0 Universal.",
    ),
    "EPL": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    ),
    "EUPL": ("Licensed under the European Union Public License, version 1.2.", "Licensed under the EUPL-1.2 or later."),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
        "Licensed under the GNU Lesser General Public License, version 3.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "Licensed under the MIT license.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
}
# What tells a licence from others that share most of its wording. A notice that holds one of its family's names is only
# confirmed where one of these stands in the text, word for word.
NAMES = {
    "AGPL": ("gnu affero general public license", "identifier agpl"),
    "Apache-2.0": ("apache license version 2 0", "identifier apache 2 0"),
    "BSD": ("bsd license", "bsd style license", "identifier bsd"),
    "CC-BY": ("cc by 4 0", "creative commons attribution 4 0"),
    "CC-BY-NC": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0"),
    "CC-BY-NC-ND": ("cc by nc nd 4 0", "creative commons attribution noncommercial noderivatives 4 0"),
    "CC-BY-ND": ("cc by nd 4 0", "creative commons attribution noderivatives 4 0"),
    "CC-BY-SA": ("cc by sa 4 0", "creative commons attribution sharealike 4 0", "creative commons attribution sharealike license"),
    "CC0": ("cc0",),
    "EPL": ("eclipse public license",),
    "EUPL": ("european union public license", "eupl"),
    "GPL": ("gnu general public license", "identifier gpl"),
    "ISC": ("isc license", "identifier isc"),
    "LGPL": ("gnu lesser general public license",),
    "MIT": ("mit license", "identifier mit"),
    "MPL-2.0": ("mozilla public license",),
}
# Sentences that speak of licences, rights or permission without naming a family; they train the unknown class.
OTHER_MENTIONS = (
    "All rights reserved.",
    "You need a driving license and permission to use this road.",
    "The license fee for this version of the software is due in May.",
    "The general public is free to use the library.",
    "Copyright of the work remains with the author.",
    "This file is available under the terms of our license agreement.",
    "The museum is open to the public under the conditions of the city.",
    "Commercial use of this software requires a license.",
)
UNKNOWN = "unknown"
SAMPLE_DOCUMENTS = 500
TEMPLATE_SHARE = 0.6
WINDOW_WORDS = 60
SCHEMA = (
    "doc_id long, license string, n_paragraphs int, "
    "notices array<struct<paragraph: int, family: string, probability: double, template_share: double>>"
)
_WORDS = re.compile(r"[a-z0-9]+").findall


def word_ngrams(text: str) -> set[str]:
    """Single words and pairs of adjacent words, in lower case, without signs."""
    words = _WORDS(text.lower())
    return {*words, *map(" ".join, zip(words, words[1:]))}


class NoticeClassifier:
    """Logistic regression over the n-grams of the notices, with its calibration and templates."""

    def __init__(self, corpus: list[str], seed: int = 0):
        rng = random.Random(seed)
        self.families = [*sorted(NOTICES), UNKNOWN]
        self.templates = {f: [word_ngrams(n) for n in NOTICES[f]] for f in NOTICES}
        self.named = {f: [_holds_name(n, f) for n in NOTICES[f]] for f in NOTICES}
        grams = sorted({g for notices in self.templates.values() for t in notices for g in t})
        self.index = {g: i for i, g in enumerate(grams)}
        unknown = [p for p in corpus if self._best_share(word_ngrams(p)) < TEMPLATE_SHARE / 2] + 20 * list(OTHER_MENTIONS)
        examples = [(_vary(n, corpus, rng), f) for f in NOTICES for n in NOTICES[f] for _ in range(40)]
        examples += [(_vary(p, corpus, rng), UNKNOWN) for p in unknown]
        rng.shuffle(examples)
        cut = len(examples) * 4 // 5
        x = self._features([t for t, _ in examples])
        y = np.array([self.families.index(f) for _, f in examples])
        self.weights = np.zeros((x.shape[1], len(self.families)))
        self._fit(x[:cut], y[:cut])
        self.sharpness, self.level = 1.0, 0.5
        self._calibrate(x[cut:], y[cut:])
        self.cues = self._cue_words(corpus)

    def _cue_words(self, corpus: list[str]) -> set[bytes]:
        """Words of which every text that can be confirmed has one: what a notice holds without them is too little.

        The corpus only decides which words are taken: the rarest, so that few other texts have them.
        """
        seen = Counter(w for p in corpus for w in set(_WORDS(p.lower())))
        cues: set[str] = set()
        for grams in (t for notices in self.templates.values() for t in notices):
            for word in sorted((g for g in grams if " " not in g), key=lambda w: (seen[w], w)):
                if sum(cues.isdisjoint(g.split()) for g in grams) / len(grams) < TEMPLATE_SHARE:
                    break
                cues.add(word)
        return {w.encode() for w in cues}

    def _best_share(self, grams: set[str]) -> float:
        return max(len(t & grams) / len(t) for notices in self.templates.values() for t in notices)

    def _features(self, texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.index) + 1))
        x[:, -1] = 1
        for row, text in zip(x, texts):
            row[[self.index[g] for g in word_ngrams(text) if g in self.index]] = 1
        return x

    def _fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> None:
        wanted = np.eye(len(self.families))[y]
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1):
            gradient = x.T @ (_softmax(x @ self.weights) - wanted) / len(x) + decay * self.weights
            first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
            self.weights -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)

    def _calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Scales the logits for the least held-out loss; the level lets one in a thousand unknown paragraphs through."""
        logits = x @ self.weights
        scales = np.geomspace(0.1, 3, 30)
        losses = [-np.log(_softmax(s * logits)[np.arange(len(y)), y] + 1e-12).mean() for s in scales]
        self.sharpness = float(scales[int(np.argmin(losses))])
        unknown = _softmax(self.sharpness * logits[y == len(self.families) - 1])[:, :-1].max(axis=1)
        self.level = float(np.clip(np.quantile(unknown, 0.999), 0.3, 0.7)) if len(unknown) else 0.5

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """Family, probability and share of the family's closest notice found; unknown unless both are high enough."""
        probability = _softmax(self.sharpness * (self._features([paragraph]) @ self.weights))[0]
        best = int(probability[:-1].argmax())
        family, grams = self.families[best], word_ngrams(paragraph)
        # Without the licence's name, only notices that don't give it can be confirmed.
        name_found = _holds_name(paragraph, family)
        share = max(
            (len(t & grams) / len(t) for t, named in zip(self.templates[family], self.named[family]) if name_found or not named),
            default=0.0,
        )
        if probability[best] < self.level or share < TEMPLATE_SHARE:
            return UNKNOWN, float(probability[-1]), share
        return family, float(probability[best]), share

    def find(self, text: str) -> list[dict]:
        """The confirmed notices of a text, each with the paragraph (line of the text) that it starts in.

        Families are told apart within a line, and a notice may go on over line ends up to an empty line. Where findings
        of one family overlap, the most complete one counts, and of equal ones the shortest. The same holds for
        findings of two families if one lacks no less of its notice than it has beyond the words of the other.
        """
        if self.cues.isdisjoint(text.lower().encode("utf-8", "replace").translate(_SIGNS_TO_SPACE).split()):
            return []
        found = []
        lines = [_WORDS(line.lower()) for line in text.split("\n")]
        for first, last, words in _readings(lines):
            if self.cues.isdisjoint(w.encode() for w in words):
                continue
            family, probability, share = self.classify(" ".join(words))
            if family != UNKNOWN:
                grams = word_ngrams(" ".join(words))
                closest = max(self.templates[family], key=lambda t: len(t & grams) / len(t))
                notice = {"paragraph": first, "family": family, "probability": probability, "template_share": share}
                found.append((notice, last, closest & grams, len(closest - grams)))
        found.sort(key=lambda f: (-f[0]["template_share"], f[1] - f[0]["paragraph"], -f[0]["probability"]))
        kept: list[tuple] = []
        for notice, last, held, lacking in found:
            if not any(
                notice["paragraph"] <= end
                and other["paragraph"] <= last
                and (notice["family"] == other["family"] or len(held - grams) <= lacking)
                for other, end, grams in kept
            ):
                kept.append((notice, last, held))
        return sorted((k[0] for k in kept), key=lambda n: (n["paragraph"], n["family"]))


def _holds_name(text: str, family: str) -> bool:
    words = f" {' '.join(_WORDS(text.lower()))} "
    return any(f" {name} " in words for name in NAMES[family])


def _readings(lines: list[list[str]]) -> Iterator[tuple[int, int, list[str]]]:
    """First line, last line and words of all that is read together: windows within lines, and the words around line ends.

    Both hold every notice of up to half a window whole, without so much prose around it that it is hidden.
    """
    half = WINDOW_WORDS // 2
    for first, line in enumerate(lines):
        for start in range(0, max(1, len(line) - half), half):
            yield first, first, line[start : start + WINDOW_WORDS]
        words = line[-half:]
        most = len(words) + half
        for last in range(first + 1, len(lines)):
            if not words or not lines[last] or len(words) >= most:
                break
            words = words + lines[last][: most - len(words)]
            yield first, last, words


_SIGNS_TO_SPACE = bytes(b if b < 128 and chr(b).isalnum() else 32 for b in range(256))


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _vary(text: str, corpus: list[str], rng: random.Random) -> str:
    """The text with a tenth of its words left out at random and, half the time, words of the corpus around it."""
    words = [w for w in text.split() if rng.random() > 0.1] or text.split()
    if corpus and rng.random() < 0.5:
        around = rng.choice(corpus).split()[:20]
        at = rng.randint(0, len(around))
        words = around[:at] + words + around[at:]
    return " ".join(words)


def corpus_paragraphs(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Up to ten paragraphs, spread by hash, of each of about ``documents`` texts drawn by hash.

    They train the unknown class; of a longer paragraph, the first 2,000 characters are enough for that.
    """
    lines = F.filter(F.split("text", "\n"), lambda p: p != "")
    some = F.slice(F.array_sort(lines, lambda a, b: F.when(F.xxhash64(a) < F.xxhash64(b), -1).when(F.xxhash64(a) > F.xxhash64(b), 1).otherwise(0)), 1, 10)
    texts = drawn(docs.filter("text is not null"), documents, "doc_id")
    return sorted(p[:2000] for row in texts.select(some.alias("p")).collect() for p in row["p"])


def find_licenses(docs: DataFrame, classifier: NoticeClassifier) -> DataFrame:
    """One row per document: its best confirmed licence family (null if none), its paragraphs, and all notices found.

    Null and empty texts have no paragraph and no notice; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(classifier)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notice = pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("template_share", pa.float64())])
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [shared.value.find(t) for t in texts]
            best = [max(f, key=lambda n: (n["template_share"], n["probability"]))["family"] if f else None for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(best, pa.string()),
                    pa.array([t.count("\n") + 1 if t else 0 for t in texts], pa.int32()),
                    pa.array(found, pa.list_(notice)),
                ],
                names=["doc_id", "license", "n_paragraphs", "notices"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, SCHEMA)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    docs = read_input(spark, tables_dir, "documents")
    return find_licenses(docs, NoticeClassifier(corpus_paragraphs(docs)))
