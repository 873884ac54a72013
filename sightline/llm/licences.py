"""Licence scans: which lines of a text state a licence, and of which family.

A logistic regression over word pairs and words tells licence families apart and
knows two further classes: "unknown", notices of no listed family, which are
reported as such, and ordinary paragraphs, which are not reported. It is trained
on the notices below with words left out at random, so that shortened and
altered notices are found. The probability from which on a family is accepted is
calibrated on held-out paragraphs. Each accepted paragraph is then compared with
the family's notices, and ``confirmed`` where enough of its words agree.

Only paragraphs with a word that is rare in ordinary text but used by a notice
are scored: no other paragraph can be a notice.

Cases: a missing or empty text has no findings. Repeated rows are reported each.
Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import read_table, sample_by_hash, slices, texts

#: Notices by which licences are usually declared, per family.
NOTICES: dict[str, tuple[str, ...]] = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at mozilla.org/MPL/2.0",
    ),
    "epl": (
        "Licensed under the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at eclipse.org/legal/epl-2.0",
    ),
    "isc": (
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc-sa": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc-nd": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Released under CC0 1.0 Universal, dedicated to the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved. No part of this publication may be reproduced without permission.",
        "Copyright. All rights reserved.",
    ),
}
UNKNOWN = "unknown"
ORDINARY = "ordinary"
#: Notices of licences without a family of their own; * stands for any name.
OTHER_NOTICES = (
    "Licensed under the * License.",
    "Released under the * Public License, version 2.0.",
    "This work is licensed under the * License, version 1.1.",
    "This software is distributed under the terms of the * license agreement.",
    "SPDX-License-Identifier: *-1.0",
    "Use of this file is governed by the * license that can be found in the LICENSE file.",
    "See the LICENSE file for the license terms of this package.",
)
#: Sentences that speak of licences or rights without granting any.
MENTIONS = (
    "The driver lost his driving licence after the accident.",
    "The city raised the licence fee for street musicians.",
    "Copyright law protects authors and their works in most countries.",
    "The company sells software licenses to schools and needs a license to trade.",
)
#: Words that tell close families apart; altered notices keep them.
_TELLING = frozenset(
    "affero lesser mozilla eclipse isc mit bsd apache gpl lgpl agpl mpl epl cc by sa nc nd sharealike noncommercial noderivatives".split()
)
_LICENCE_LIKE = re.compile(r"(?i)licen[sc]e|copyright|rights reserved|public domain")
_LINE = re.compile(r"[^\n]+")
#: Between paragraphs: lines without any text, comment marks aside.
_BREAK = re.compile(r"\n[\s#*/;%-]*\n")
#: Lines that one notice is looked for in, and the agreement from which on it is confirmed.
MOST_LINES = 8
CONFIRM = 0.6
#: Lines of text that may stand between two pieces of one notice.
MOST_BETWEEN = 3
#: A licence called by a name of its own, rather than as "the License".
_NAMED = re.compile(r"(?i)\b(?:under|the)\s+(?!licen[sc]e|the\b|terms\b)[\w.-]+(?:\s+[\w.-]+){0,3}?\s+licen[sc]e|identifier:\s*\w")
_WORD = re.compile(r"[a-z]+|[0-9.]*[0-9]")


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def grams(found: list[str]) -> set[str]:
    """Words and neighbouring pairs of words."""
    return {*found, *map(" ".join, zip(found, found[1:]))}


@dataclass
class LicenceModel:
    """Weights per feature and class, the accepted probability, and the rare words of the notices."""

    classes: list[str]
    features: dict[str, int]
    weights: np.ndarray
    threshold: float
    rare: frozenset[str]

    def chances(self, found: list[str]) -> np.ndarray:
        on = [self.features[g] for g in grams(found) if g in self.features]
        scores = self.weights[-1] + self.weights[on].sum(axis=0) / max(1.0, len(on)) ** 0.5
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()

    def judge(self, paragraph: str) -> tuple[str, float, float] | None:
        """(family, probability, agreement with its closest notice), or None if it's no notice.

        A notice of no family, or of none with enough certainty, is unknown and agrees with nothing.
        """
        found = words(paragraph)
        if self.rare.isdisjoint(found):
            return None
        chances = self.chances(found)
        best = int(chances.argmax())
        if self.classes[best] == ORDINARY:
            return None
        if self.classes[best] == UNKNOWN or chances[best] < self.threshold:
            likely = 1 - float(chances[self.classes.index(ORDINARY)])
            return (UNKNOWN, likely, 0.0) if likely >= 0.5 and _LICENCE_LIKE.search(paragraph) else None
        return self.classes[best], float(chances[best]), agreement(found, self.classes[best])


Notice = tuple[int, int, str, float, float]


def notices(text: str, model: LicenceModel, confirm: float = CONFIRM) -> list[Notice]:
    """Start, end and judgement of each notice, on one line or wrapped over neighbouring lines of a paragraph.

    From each line with a rare word on, the run of lines that agrees best with a
    notice counts. A weak piece that continues an unfinished sentence belongs to
    the notice before it, and so do further pieces of its family and those that
    only speak of "the License", also after a blank line. Thus a licence header is
    one notice, whatever its length.
    """
    lines = [m.span() for m in _LINE.finditer(text)]
    likely = [not model.rare.isdisjoint(words(text[a:b])) for a, b in lines]

    def judge(first: int, last: int) -> tuple[str, float, float] | None:
        return model.judge(text[lines[first][0] : lines[last][1]])

    def together(line: int) -> bool:
        """Whether a line belongs to the same paragraph as the one before it."""
        return not _BREAK.match(text, lines[line - 1][1], lines[line][0]) and bool(text[slice(*lines[line])].strip(" \t\r#*/;%-"))

    def scan(first: int, stop: int) -> Iterator[tuple[int, int, tuple[str, float, float]]]:
        at = first
        while at < stop:
            best = None
            for last in range(at, min(at + MOST_LINES, stop)) if likely[at] else ():
                if last > at and not together(last):
                    break
                if (last == at or likely[last]) and (judged := judge(at, last)) and (not best or judged[2] > best[1][2]):
                    best = last, judged
            if not best:
                at += 1
                continue
            (last, judged), start = best, at
            while start < last and (less := judge(start + 1, last)) and less[0] == judged[0] and less[2] >= judged[2]:
                start, judged = start + 1, less
            yield from scan(at, start)
            while start > first and start == at and together(start) and (more := judge(start - 1, last)) and more[0] == judged[0] and more[2] > judged[2]:
                start, judged, at = start - 1, more, start - 1
            yield start, last, judged
            first = at = last + 1

    found: list[tuple[int, int, tuple[str, float, float]]] = []
    for start, last, judged in scan(0, len(lines)):
        if found and judged[2] < confirm and found[-1][1] == start - 1 and together(start):
            before = text[lines[found[-1][0]][0] : lines[start - 1][1]].rstrip()
            if not before.endswith((".", "!", "?")):
                found[-1] = found[-1][0], last, max(found[-1][2], judged, key=lambda j: j[2])
                continue
        found.append((start, last, judged))

    def continues(one: tuple, other: tuple) -> bool:
        """Whether two neighbouring pieces are one notice: of one family, or one of them names no licence."""
        between = range(one[1] + 1, other[0])
        if sum(bool(text[slice(*lines[k])].strip(" \t\r#*/;%-")) for k in between) > MOST_BETWEEN:
            return False
        nameless = [j[0] == UNKNOWN and not _NAMED.search(text[lines[a][0] : lines[b][1]]) for a, b, j in (one, other)]
        return one[2][0] == other[2][0] != UNKNOWN or any(nameless)

    whole: list[tuple[int, int, tuple[str, float, float]]] = []
    for piece in found:
        if whole and continues(whole[-1], piece):
            best = max(whole[-1][2], piece[2], key=lambda j: (j[0] != UNKNOWN, j[2]))
            piece = whole.pop()[0], piece[1], best
        whole.append(piece)
    return [(lines[start][0], lines[last][1], *judged) for start, last, judged in whole]


def agreement(found: list[str], family: str) -> float:
    """Share of a notice's words and pairs that a paragraph has, for the notice that fits best."""
    own = grams(found)
    return max(len(own & g) / len(g) for g in (grams(words(n)) for n in NOTICES[family]))


def fit(ordinary: list[str], *, variants: int = 60, precision: float = 0.995, passes: int = 300, seed: int = 7) -> LicenceModel:
    """Train on altered notices and ``ordinary`` paragraphs; a quarter of both calibrates."""
    random = np.random.default_rng(seed)
    classes = [*NOTICES, UNKNOWN, ORDINARY]
    common = Counter(w for p in ordinary for w in set(words(p)))
    rare = frozenset(w for family in (*NOTICES.values(), OTHER_NOTICES) for n in family for w in words(n) if common[w] * 1000 <= len(ordinary) and len(w) > 2)
    samples = [(ORDINARY, words(p)) for p in ordinary]
    known = NOTICES | {UNKNOWN: OTHER_NOTICES, ORDINARY: MENTIONS}
    for family, notices in known.items():
        for notice in notices:
            whole = words(notice)
            samples += [(family, [w for w in whole if w in _TELLING or random.random() > share]) for share in np.linspace(0, 0.3, variants)]
    names = sorted({g for family in known.values() for n in family for g in grams(words(n))})
    features = {g: i for i, g in enumerate(names)}
    x = np.zeros((len(samples), len(names) + 1), np.float32)
    for row, (_, found) in zip(x, samples):
        on = [features[g] for g in grams(found) if g in features]
        row[on] = 1 / max(1.0, len(on)) ** 0.5
    x[:, -1] = 1
    y = np.array([classes.index(c) for c, _ in samples])
    held = random.random(len(x)) < 0.25
    own, target = x[~held], np.eye(len(classes), dtype=np.float32)[y[~held]]
    share = 1 / np.bincount(y[~held], minlength=len(classes)).clip(1)[y[~held]]
    share = (share / share.sum()).astype(np.float32)[:, None]  # each class counts alike
    weights = np.zeros((x.shape[1], len(classes)), np.float32)
    for _ in range(passes):
        scores = own @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weights -= 20 * (own.T @ ((chance - target) * share) + 1e-5 * weights)
    model = LicenceModel(classes, features, weights, 0.0, rare)
    judged = [(model.chances(found), label) for (_, found), label, h in zip(samples, y, held) if h]
    scored = sorted(((p.max(), p.argmax() == k) for p, k in judged if p.argmax() < len(NOTICES)), reverse=True)
    right = np.cumsum([ok for _, ok in scored]) / np.arange(1, len(scored) + 1)
    good = np.flatnonzero(right >= precision)
    model.threshold = max(0.5, float(scored[good[-1]][0])) if len(good) else 1.0
    return model


def sample_paragraphs(docs: DataFrame, *, max_docs: int = 2000, text_col: str = "text") -> list[str]:
    """The middle paragraph of up to ``max_docs`` documents, picked by hash, without any that names a licence."""
    lines = F.filter(F.split(text_col, "\n"), lambda p: F.length(F.trim(p)) > 0)
    middle = F.get(lines, F.floor(F.size(lines) / 2).cast("int"))
    ordinary = (
        docs.select(F.substring(middle, 1, 2000).alias("paragraph"), F.xxhash64(text_col).alias("draw"))
        .where(~F.lower("paragraph").rlike("licen[sc]e|copyright|rights reserved"))
    )
    return [r.paragraph for r in sorted(sample_by_hash(ordinary, max_docs).collect(), key=lambda r: r.draw)]


def find_licences(
    docs: DataFrame, model: LicenceModel, *, confirm: float = CONFIRM, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per licence notice: doc_id, start, end, family, probability, agreement, confirmed."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        hint = re.compile("|".join(sorted(map(re.escape, model.rare), key=len, reverse=True)) or r"(?!)")
        for batch in slices(batches, "text"):
            rows, found = [], []
            for i, text in enumerate(texts(batch, "text")):
                if not hint.search(text.lower()):
                    continue
                own = notices(text, model, confirm)
                rows += [i] * len(own)
                found += own
            columns = list(zip(*found)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "start", "end", "family", "probability", "agreement"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        find, f"doc_id {kind}, start long, end long, family string, probability double, agreement double"
    ).withColumn("confirmed", F.col("agreement") >= confirm)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return find_licences(docs, fit(sample_paragraphs(docs)))
