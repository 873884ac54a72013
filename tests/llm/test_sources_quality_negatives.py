"""Source divergence, document quality and hard negatives against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from sightline.llm import hard_negatives, quality, source_divergence

DOCS = "doc_id long, text string, lang string, source string, term string, fold string, n string"
LABELS = "doc_id long, quality int, toxic int"


def documents(spark, rows):
    """(doc_id, text, lang, source) rows, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)


def mixed_texts(n=160):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 4))) for _ in range(60)]
    rows = [
        (i, " ".join(rng.choices(words[: rng.choice([5, 20, 60])], k=rng.randrange(40))), rng.choice(["en", "de", None]), rng.choice("stuvwx"))
        for i in range(n)
    ]
    return [*rows, (n, None, "en", None), (n + 1, "", "fr", "s"), (n + 2, "ÀB ab-AB\x001", "fr", "t"), rows[0], (None, "word " * 30_000, "en", "s")]


def shares(counts, kept):
    total = sum(counts[t] for t in kept) + 5 * len(kept)
    return {t: 1 + 1_000_000_000 * (counts[t] + 5) // total for t in kept}


def expected_divergence(rows, min_docs, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)
        groups[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        own = {s: c for (name, s), c in groups.items() if name == lang}
        usual, share = shares(sum(own.values(), Counter()), kept), {s: shares(c, kept) for s, c in own.items()}
        for s in own:
            pairs = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in own if o != s]
            terms = [(share[s][t] - usual[t], t) for t in kept if own[s][t] and share[s][t] > usual[t]]
            for part, listed, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(listed, key=lambda x: (-x[0], x[1].encode()))[:most]
                found |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


def test_divergence_matches_brute_force(spark):
    rows = mixed_texts()
    expected = expected_divergence(rows, 4, 5)
    assert len(expected) > 100
    for settings in ({}, {"tile_sources": 2, "block_terms": 7}):  # one tile, and many
        result = source_divergence.source_divergence(documents(spark, rows), min_docs=4, top_terms=5, **settings).collect()
        assert Counter(map(tuple, result)) == Counter(expected)
    assert source_divergence.source_divergence(documents(spark, [])).count() == 0


def test_quadtrees_price_blank_squares_like_single_cells():
    rng = np.random.default_rng(1)
    trees, tables = [], []
    for _ in range(2):
        blank, width = rng.integers(1, 50, 19), 70
        rows, columns = np.array([0, 3, 3, 17]), np.array([1, 1, 60, 69])
        found = rng.integers(60, 90, 4)
        table = np.repeat(blank[:, None], 96, 1)  # 70 columns fill three squares of side 32
        table[rows, columns] = found
        tables.append(table)
        trees.append(source_divergence.Quadtree(rows, columns, found, blank, width))
    expected = np.abs(tables[0][:, None] - tables[1]).sum(2)
    assert (source_divergence.distances(*trees)[:19, :19] == expected).all()


def counts_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    at = defaultdict(list)
    for i in range(len(words) - 7):
        at[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\t", "a\n\na\nb\r\na", "one two three four five six seven", "x " * 8, "x " * 9, "é#*| 𝒳 <>\x0bw"]
    for _ in range(60):
        parts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 30))) for _ in range(4)]
        texts.append(rng.choice([" ", "\n", " \t\n"]).join(rng.choices(parts, k=7)))
    texts.append(" ".join(str(i % 9000) for i in range(20_000)))
    labels = spark.createDataFrame([(1, None, None), (2, 0, 1)], LABELS)
    docs = documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])
    rows = quality.quality_report(docs, labels).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == counts_of(texts[r.doc_id])
        assert r.base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])
        assert r.kept != r.base_failed  # nothing is trusted, so the counts alone decide


def test_text_unlike_trusted_documents_is_dropped(spark):
    rng = random.Random(10)
    vocabulary = {kind: ["".join(rng.choices(letters, k=3)) for _ in range(300)] for kind, letters in (("good", "abcdef"), ("junk", "XYZ#!$"))}
    kinds = ["good"] * 300 + ["junk"] * 60
    docs = documents(spark, [(i, " ".join(rng.choices(vocabulary[k], k=rng.randrange(30, 90))), "en", "s") for i, k in enumerate(kinds)])
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 360, 2)] * 2, LABELS)
    kept = {r.doc_id for r in quality.quality_report(docs, labels).where("kept").collect()}
    assert len([i for i in kept if i < 300]) >= 295 and not [i for i in kept if i >= 300]
    assert quality.quality_report(documents(spark, []), labels).count() == 0


def test_multiplication_is_exact():
    rng = np.random.default_rng(2)
    for shape in ((1, 1, 1), (33, 70, 41), (64, 64, 64), (5, 90, 200), (40, 17, 129)):
        a, b = rng.integers(-(1 << 25), 1 << 25, shape[:2]), rng.integers(-(1 << 25), 1 << 25, shape[1:])
        assert (hard_negatives.multiply(a, b) == a @ b).all()


def expected_negatives(rows, is_anchor):
    vectors = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            whole = (label, [int(np.floor(256 * x)) for x in vector])
            vectors[i] = min(whole, vectors.get(i, whole))
    found = set()
    for a in filter(is_anchor, vectors):
        label, own = vectors[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in vectors.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            found |= {(a, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(inside[:3])}
    return found


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in rng.choice([-0.5, 0.25, 0.5, 1.0], 6)], int(rng.integers(3))) for i in range(150)]
    rows += [(200, None, 1), (202, [0.5] * 6, None), (204, [0.5, None], 1), (206, [float("nan")], 1), (208, [float("inf")], 1)]
    rows += [(210, [], 1), (212, [1.0, 1.0], 0), rows[4], rows[10], (20, [1.0] * 6, 2)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<float>, label int, id string, anchor string")
    expected = expected_negatives(rows, lambda i: i % 4 == 0)
    assert len(expected) > 100
    for settings in ({}, {"anchor_rows": 9, "candidate_rows": 20}):  # one block, and many
        result = hard_negatives.hard_negatives(table, F.col("vec_id") % 4 == 0, **settings).collect()
        assert Counter(map(tuple, result)) == Counter(expected)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 4 == 0).count() == 0
