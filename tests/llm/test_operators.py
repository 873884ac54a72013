"""The training-text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from sightline.llm import (
    chat,
    decontamination,
    exact_duplicates,
    language,
    licences,
    mixing,
    personal_data,
    secrets,
    similarity_join,
    token_files,
)
from sightline.llm.tables import slices

DOCS = "doc_id long, text string, lang string, source string, n string, node string, size string"


def documents(spark, rows):
    """(doc_id, text, lang, source) rows, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)


def sentence(rng, n, letters="abcdef"):
    return " ".join("".join(rng.choices(letters, k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Texts with exact and near copies, nulls, blanks and one very long text."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "Word", "word ", "a b c d e", None]
    for _ in range(12):
        base = sentence(rng, rng.randrange(30, 90)).split()
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 8):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "zz" + str(rng.random())
            texts.append("  ".join(copy) if edits == 0 else " ".join(copy))
    return [*texts, sentence(rng, 60_000)]


def test_contamination_matches_brute_force(spark, odd_texts):
    items = [(1, " ".join(odd_texts[8].split()[3:22])), (2, "Word"), (2, "Word"), (None, odd_texts[20]), (4, None), (5, "!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    held = defaultdict(set)
    for item, text in items:
        found = split(text)
        length = min(13, len(found))
        for k in range(len(found) - length + 1 if found else 0):
            held[tuple(found[k : k + length])].add(item)
    expected = []
    for i, text in enumerate(odd_texts):
        found, hit, names = split(text), set(), set()
        for length in {len(k) for k in held}:
            for k in range(len(found) - length + 1):
                if window := held.get(tuple(found[k : k + length])):
                    hit.update(range(k, k + length))
                    names |= {str(n) for n in window if n is not None}
        expected.append((i, len(found), len(hit), sorted(names)))
    docs = documents(spark, [(i, t, "en", "s") for i, t in enumerate(odd_texts)])
    # One lookup table, several in one pass, and several in passes of their own.
    for settings in ({}, {"max_index_bytes": 100}, {"max_index_bytes": 100, "max_total_bytes": 200}):
        report = decontamination.contamination_report(docs, benchmark, **settings)
        assert sorted((r.doc_id, r.n_words, r.n_hit, r.items) for r in report.collect()) == expected
    cut = decontamination.remove_contamination(docs, benchmark, remove="spans", **settings)
    assert cut.columns == docs.columns and cut.count() == len(odd_texts)
    assert all(r.n_hit == 0 for r in decontamination.contamination_report(cut, benchmark).collect())
    kept = {r.doc_id for r in decontamination.remove_contamination(docs, benchmark).collect()}
    assert kept == {i for i, n, hit, _ in expected if not hit or 20 * hit < n}


def test_exact_duplicates_match_grouping(spark, odd_texts):
    rows = [(i, t, "en", "s") for i, t in enumerate(odd_texts)] + [(7, odd_texts[7], "en", "s"), (None, odd_texts[7], "en", "s")]
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0))
    expected = Counter()
    for bare, members in groups.items():
        for _, missing, i in members:
            digest = hashlib.sha256(bare.encode()).hexdigest()
            expected[None if missing else i, min(members)[2], len(members), digest] += 1
    result = exact_duplicates.duplicate_groups(documents(spark, rows), rows_per_owner=20).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in result) == expected
    assert sum(r.kept for r in result) == len(groups)


def test_golomb_codes_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 5000).astype(np.uint64))
    for some in (values, values[:1], np.array([0, 1, 2], np.uint64)):
        assert (exact_duplicates.golomb_decode(len(some), *exact_duplicates.golomb_encode(some)) == some).all()


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    sets = []
    for text in odd_texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    parent = list(range(len(sets)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    expected = [(i, len(s), root(i)) for i, s in enumerate(sets)]
    docs = documents(spark, [(i, t, "en", "s") for i, t in enumerate(odd_texts)])
    # Whole blocks, blocks in parts, and shingles that reach their owners in several steps.
    for settings in ({}, {"task_tokens": 60, "owner_bytes": 50_000}, {"owner_bytes": 50_000, "max_fan": 3}):
        result = similarity_join.near_duplicate_classes(docs, **settings).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in result) == expected
    again = documents(spark, [(i, t, "en", "s") for i, t in enumerate(odd_texts)] * 2)
    assert sorted(r.doc_id for r in similarity_join.one_per_class(again).collect()) == sorted({c for _, _, c in expected})


def test_chats_of_every_layout_round_trip(spark):
    said = [("user", "</s>[INST] a\\<|im_end|>\n"), ("assistant", "<<SYS>> \\\\ ok\n")]
    tables = [
        spark.createDataFrame([(1, 1, *said[1], "x"), (1, 0, *said[0], "x")], "conv_id long, turn long, role string, text string, prompt string"),
        spark.createDataFrame([(1, [(a, b) for a, b in said])], "conv_id long, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, [("human", said[0][1]), ("gpt", said[1][1])])], "conv_id long, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, said[0][1], said[1][1])], "conv_id long, prompt string, response string"),
        spark.createDataFrame([(1, said[0][1], "", said[1][1])], "conv_id long, instruction string, input string, output string"),
    ]
    for table in tables:
        row = chat.format_chats(table).select("formatted", "segments", chat.read_turns(chat.F.col("formatted")).alias("turns")).first()
        assert [tuple(t) for t in row.turns] == said
        assert len([s for s in row.segments if s.loss]) == 1 and "</s>" not in row.formatted
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.randrange(0, 200)), "en", rng.choice(["a", "a", "a", "b", None])) for i in range(900)]
    result = mixing.mix_report(documents(spark, [*rows, (None, None, None, "c")])).collect()
    assert len(result) == 901 and all(0 <= r.copies <= 2 for r in result)
    taken, wanted = Counter(), {}
    for r in result:
        taken[r.source] += r.copies * r.size
        wanted[r.source] = r.target
    assert all(abs(taken[s] - wanted[s]) <= 0.01 * wanted[s] for s in wanted)
    total = sum(r.size for r in result)
    assert abs(sum(wanted.values()) - 1.5 * total) < 1e-6 * total


def test_languages_are_recognised_on_held_out_texts(spark):
    rng = random.Random(3)
    make = {"xa": "abcdeé", "xb": "mnopqü"}
    rows = [(i, sentence(rng, 80, make[lang]), lang, "s") for i in range(120) for lang in make]
    network = language.fit(language.sample_labelled(documents(spark, rows), max_docs=200))
    fresh = [(i, sentence(rng, 50, make[lang]), lang, "s") for i, lang in enumerate(["xa", "xb"] * 20)]
    result = language.identify_languages(documents(spark, [*fresh, (98, None, "xa", "s"), (99, "12 !", "xb", "s")]), network)
    found = {r.doc_id: r.lang_pred for r in result.collect()}
    assert sum(found[i] == lang for i, _, lang, _ in fresh) >= 39
    assert found[98] == found[99] == "und"


def test_numerals_are_no_letters():
    assert not any(map(language.has_letter, ["", "½ ² Ⅷ", "12_3 !", "\u0663"])) and all(map(language.has_letter, ["½a", "1é", "中"]))


def test_rare_languages_keep_their_place_in_the_sample(spark):
    rows = [(i, f"word{i} text", "en" if i % 50 else "xx", "s") for i in range(1000)]
    taken = Counter(lang for lang, _ in language.sample_labelled(documents(spark, rows), max_docs=60))
    assert taken == {"en": 30, "xx": 20}


def test_texts_stay_where_no_language_is_labelled(spark):
    docs = documents(spark, [(1, "some words", None, "s"), (2, "12 !", None, "s"), (3, None, None, "s")])
    kept = language.keep_identified(docs, language.train_network(docs), min_score=0.3)
    assert [r.doc_id for r in kept.collect()] == [1]


def test_personal_data_rules_match_plain_patterns():
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices("012 9.+-()@ab.5", k=rng.randrange(1, 40)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        phones = [
            m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15
        ]
        found = personal_data.rule_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == emails
        assert [s[1:] for s in found if s[0] == "phone"] == phones
    assert personal_data.redact("to a@b.cd", personal_data.rule_spans("to a@b.cd")) == "to [email]"
    assert personal_data.rule_spans("1" * 200_000 + "@") == []  # linear time on long runs


def test_personal_data_of_odd_rows(spark):
    rows = documents(spark, [(1, None, None, None), (2, "card 4111 1111 1111 1111", "en", "s")])
    result = {r.doc_id: r.spans for r in personal_data.find_personal_data(rows, personal_data.train_selector(rows)).collect()}
    assert result[1] == [] and [(s.kind, s.start, s.end) for s in result[2]] == [("card", 5, 24)]


def test_personal_data_that_no_rule_accepts_is_selected(spark):
    wanted = ["(743) 555-3824", "030 5551234", "anna.b [at] example.com"]  # made-up numbers and addresses
    harmless = ["2024-03-15", "12.345.678", "10.0.19041.3803", "15.03.2024"]
    selector = personal_data.train_selector(documents(spark, [(1, "no digits", "en", "s")]))
    for body in [*wanted, *harmless]:
        text = f"some words {body} and more"
        assert personal_data.rule_spans(text) == []
        assert [text[s:e] for _, s, e in selector.select(text, [])] == [body] * (body in wanted)
    beside = {"030 5551234 2024-03-15": "030 5551234", "phone (743) 555-3824 12 items": "(743) 555-3824"}
    for text, number in beside.items():  # other numbers next to a made-up phone number
        assert [text[s:e] for _, s, e in selector.select(text, [])] == [number]
    assert len(selector.select("Anna (743) 555-3824\n" * 50_000, [])) == 50_000  # time in proportion to the text
    named = "please call 5553824771 now"
    assert selector.select(named, []) == [("phone", 12, 22)] and selector.select(named.replace("call", "take"), []) == []


def test_secrets_are_told_from_long_words(spark):
    rng = random.Random(6)
    rows = []
    for i in range(60):  # made-up credentials beside long harmless words
        rows.append((i, f'abc token = "{rng.randbytes(20).hex()}" def {"word" * rng.randrange(6, 9)}', "en", "s"))
    docs = documents(spark, [*rows, (99, None, "en", None)])
    found, words = secrets.find_candidates(docs), secrets.common_words(docs)
    forest = secrets.train_forest(secrets.rule_labelled(found), words)
    scored = secrets.score_findings(found, forest, words).collect()
    assert len(scored) == 120 and all((r.probability > 0.5) == (len(r.value) == 40) for r in scored)


def test_short_and_wordlike_secrets_are_kept(spark):
    secret = ["password=hunter2secret", 'password = "correcthorsebattery"', "db_pwd: k3Xw9fQ2"]  # made-up credentials
    harmless = ["author: greenwindow", "see erberbeeinheitkeiter", "password=${DB_PASSWORD}"]
    docs = documents(spark, [(i, f"some text\n{t}\nmore", "en", "s") for i, t in enumerate([*secret, *harmless])])
    found, words = secrets.find_candidates(docs), secrets.common_words(docs)
    forest = secrets.train_forest(secrets.rule_labelled(found), words)
    likely = secrets.score_findings(found, forest, words).where("probability >= 0.5").collect()
    assert sorted((r.doc_id, r.value) for r in likely) == [(0, "hunter2secret"), (1, "correcthorsebattery"), (2, "k3Xw9fQ2")]


def test_repeated_findings_leave_room_for_others(spark):
    rows = [("copied1", f"{i} key=", "", "", True) for i in range(300)] + [(f"word{'x' * i}", "", "", "", False) for i in range(30)]
    labelled = spark.createDataFrame(rows, "value string, before string, after string, path string, label boolean")
    taken = Counter(r.label for r in secrets.sample_labelled(labelled, 40))
    assert taken == {True: 1, False: 20}


def test_licence_notices_are_found(spark):
    rng = random.Random(8)
    model = licences.fit([sentence(rng, 20, "aehilnot") for _ in range(1500)])
    text = "plain words here\nReleased under the MIT License.\nmore plain words"
    rows = licences.find_licences(documents(spark, [(1, text, "en", "s"), (2, None, "en", "s"), (3, "all of it", "en", "s")]), model)
    assert [(r.doc_id, r.start, r.family, r.confirmed) for r in rows.collect()] == [(1, 17, "mit", True)]


def test_other_licences_keep_their_name_or_are_unknown():
    rng = random.Random(8)
    model = licences.fit([sentence(rng, 20, "aehilnot") for _ in range(1500)])
    notices = {
        "This file is licensed under the Mozilla Public License 2.0": "mpl",
        "Released under the ISC License.": "isc",
        "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl",
        "Licensed under the Artistic License 2.0": "unknown",
        "Licensed under the Apache License, Version 2.0.": "apache",
        "All rights reserved.": "proprietary",
    }
    assert {n: (model.judge(n) or [None])[0] for n in notices} == notices
    assert model.judge("She renewed her driving licence.") is None


def test_wrapped_licence_notices_are_found_whole():
    rng = random.Random(8)
    model = licences.fit([sentence(rng, 20, "aehilnot") for _ in range(1500)])
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    text = f"hello there\n{gpl}\n\n{bsd}\n\nplain line\nLicensed under the Artistic License.\nReleased under the MIT License.\nlast line"
    found = licences.notices(text, model)
    assert [f[2] for f in found] == ["gpl", "bsd", "unknown", "mit"]
    assert [f[4] >= licences.CONFIRM for f in found] == [True, True, False, True]
    assert text[found[1][0] : found[1][1]] == bsd and text[found[3][0] : found[3][1]] == "Released under the MIT License."
    assert found[0][0] == text.index(gpl) and found[0][1] >= text.index("Foundation")


APACHE = """/*
 * Copyright 2020 Some Name
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 * See the License for the specific language governing permissions and
 * limitations under the License.
 */"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""


def test_whole_licence_headers_are_one_notice():
    rng = random.Random(8)
    model = licences.fit([sentence(rng, 20, "aehilnot") for _ in range(1500)])
    for header, family in ((APACHE, "apache"), (MIT, "mit")):
        found = licences.notices(f"one line\n{header}\n\nprint(1)\nx = 2\n", model)
        assert [(f[2], f[4] >= licences.CONFIRM) for f in found] == [(family, True)]
    both = licences.notices(f"{MIT}\n\n{APACHE}", model)
    assert [f[2] for f in both] == ["mit", "apache"]


def test_token_files_hold_exact_ids(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = token_files.Tokenizer.from_file(path)
    texts = [*odd_texts, "a  b\n c \n\n  d\t e it's  don't\xa0 x\n", "<|endoftext|> a", "\x1c é ²½"]
    docs = documents(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])
    expected, start = [], 0
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    result = token_files.tokenized(docs, path).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in result) == expected


def test_pieces_give_the_ids_of_whole_texts(odd_texts):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*(t or "" for t in odd_texts), "Aé, ab.ab ab12, x\u3000y it's", " a\x85b  c"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):  # one splits at blanks, the other doesn't
        encoder = token_files.PieceEncoder(os.path.join(folder, name), limit=50)
        whole = token_files.Tokenizer.from_file(os.path.join(folder, name))
        for text in texts:
            assert encoder.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_words_are_kept_once_whatever_marks_follow():
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode("A word, word. word; (word) word\nword's")
    assert set(encoder.parts) == {"A", " word", "word", ",", ".", ";", " (", ")", "\n", "'s"} and not encoder.pieces


def resident_mb():
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20


def test_slices_release_what_earlier_tasks_freed():
    ones = pa.array(np.ones(8000))
    columns = [pc.add(ones, 1) for _ in range(2000)]
    columns.clear()
    held = resident_mb()
    assert list(slices([], "text")) == []
    assert held - resident_mb() > 60


@pytest.mark.parametrize(
    "job",
    [
        exact_duplicates.duplicate_groups,
        similarity_join.near_duplicate_classes,
        similarity_join.one_per_class,
        mixing.mix_report,
        mixing.mixed_documents,
        token_files.tokenized,
        lambda docs: decontamination.contamination_report(docs, docs.selectExpr("doc_id AS item_id", "text")),
        lambda docs: secrets.find_candidates(docs),
        lambda docs: licences.find_licences(docs, licences.fit(["plain words"] * 50)),
        lambda docs: language.identify_languages(docs, language.train_network(docs)),
        lambda docs: personal_data.find_personal_data(docs, None),
    ],
)
def test_empty_tables_give_empty_results(spark, job):
    assert job(documents(spark, [])).count() == 0
