"""Personal data: exact rules for four kinds, and a boosted model for what they miss.

The rules find e-mail addresses, IPv4 addresses, payment card numbers and phone
numbers with a country code. Broader patterns then propose further spans, such
as phone numbers without a country code and addresses spelled out. Boosted trees
score these by their format and the words around them. They learn from numbers
and addresses that the rules accept, rewritten so that no rule would, from dates
and amounts in the texts, and from generated examples of common formats, so that
a model exists for any corpus. Only scores above a threshold calibrated on
held-out examples are selected. Selected spans never replace or overlap those of
the rules.

Cases: a missing or empty text has no spans. Each row is judged on its own.
Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.tables import read_table, sample_by_hash, slices, texts
from sightline.llm.trees import Boosted, calibrated_threshold

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Everything that numbers of any kind are written with; all number patterns match inside one run.
_NUMBERS = re.compile(r"[+(]*[0-9][0-9 ().+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Broader proposals: runs of neighbouring groups of digits, and addresses spelled out.
_GROUP = re.compile(r"\(?[0-9]+\)?")
_JOINT = re.compile(r"[ .-]{0,2}")
_SPELLED = re.compile(r"[A-Za-z0-9._-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,64}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,64})+")
#: Digits that stand beside a span with at most two marks between.
_BEFORE = re.compile(r"(?:([0-9]+)[)]?[ .-]{1,2}[(]?)?$")
_AFTER = re.compile(r"(?:[)]?[ .-]{1,2}[(]?([0-9]{1,12}))?")
_CONTEXT = ("phone", "tel", "call", "mobil", "fax", "card", "visa", "pay", "ip", "host", "mail", "contact")
_COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[ .-]+(?=[(0-9])")
#: Numbers in texts that are surely no personal data: dates, and amounts with grouped thousands.
_HARMLESS = re.compile(
    r"(?:19|20)[0-9]{2}([.-])[01][0-9]\1[0-3][0-9]|[0-3][0-9]([.-])[01][0-9]\2(?:19|20)[0-9]{2}|[0-9]{1,3}(?:\.[0-9]{3}){2,}"
)
#: Formats to generate examples from; # is any digit, N one from 2 to 9, a any letter.
_PHONE_FORMATS = (
    "(N##) ###-####", "(N##) N######", "N##-###-####", "N## ### ####", "N##.###.####", "1-N##-###-####", "1 (N##) ###-####",
    "0N# #######", "0N## ######", "0N## ### ####", "0N## #######", "0N### ######", "(0N#) ########", "(0N##) ### ####", "0N#-#######",
    "0N ## ## ## ##", "0N.##.##.##.##", "0N-##-##-##-##", "00N# N## ######", "00N# N# ### ####", "020 #### ####",
)
#: Phone numbers only where a word before them says so.
_NAMED_FORMATS = ("N########", "N#########", "0N########", "0N#########", "N## ### ###", "N## ## ## ##", "N# ## ## ##", "N###-####", "N### ####")
_OTHER_FORMATS = (
    "20##-0N-1#", "1#.0N.20##", "1#-0N-19##", "20##-0N-1# 1#", "1#.0N.20## - 2#.0N.20##", "1N.###.###", "N##.###.###", "N.###.###.###",
    "N ### ###.##", "N.########", "N##.######", "1#.####  N#.####", "201# 201# 202#", "19## - 20## - 20##", "N# N# N# N# N#", "1# 2# 3# 4# 5# 6#",
    "N.#.#####.###", "1#.0.#####.###", "N#.#.#.######", "978-N-##-######-#", "N##-##-####", "N####-N####", "N###########",
    "N### #### #### ####", "N##########a", "a##########a",
)
_CARD_FORMATS = ("34## ###### #####", "37##-######-#####", "36## ###### ####", "4###  ####  ####  ####", "5###.####.####.####")
_ADDRESS_FORMATS = ("aaaa [at] aaaaa.aaa", "aaa.aaaa(at)aaaaaa.aa", "aaaaa# (at) aaaaaa (dot) aaa", "aa_aaa[at]aaaa-aaa[dot]aa", "aaaa [at] aaa [dot] aaaaa.aa")
_OTHER_AT_FORMATS = ("aaaa (at) N.##", "aaaaa [at] 1#.0N.20##", "aaa (at) #.#", "aaaaaa [at] aaa.#")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Found from each @ outwards, which takes linear time on any text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def _small(part: str) -> bool:
    part = part.lstrip("0") or "0"
    return len(part) <= 3 and int(part) <= 255


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def rule_spans(text: str) -> list[Span]:
    """Spans that the rules accept, by kind and start."""
    found = list(_emails(text))
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        part, at = run.group(), run.start()
        found += [("ip", at + m.start(), at + m.end()) for m in _IP.finditer(part) if all(map(_small, m.group().split(".")))]
        for m in _CARD.finditer(part):
            digits = _digits(m.group())
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", at + m.start(), at + m.end()))
        found += [
            ("phone", at + m.start(), at + m.end()) for m in _PHONE.finditer(part) if 8 <= len(_digits(m.group())) <= 15
        ]
    return sorted(found, key=_by_kind)


def _by_kind(span: Span) -> tuple[int, int]:
    return KINDS.index(span[0]), span[1]


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data: every run of neighbouring groups with 8 to 19 digits.

    They overlap each other, and can overlap those of the rules; a run of more digits
    holds no number of a known kind, so each group starts a few runs at most.
    """
    found = [("email", *m.span()) for m in _SPELLED.finditer(text)] if "at)" in text or "at]" in text else []
    for run in _NUMBERS.finditer(text):
        at = run.start()
        if run.end() - at < 7:
            continue
        groups = [(m.start(), m.end(), len(_digits(m.group()))) for m in _GROUP.finditer(run.group())]
        for i, (start, _, _) in enumerate(groups):
            digits, last = 0, start
            for begin, end, size in groups[i:]:
                digits += size
                if digits > 19 or not _JOINT.fullmatch(run.group(), last, begin):
                    break
                last = end
                if digits > 7:
                    dots = run.group().count(".", start, end)
                    kind = "card" if digits >= 14 else "ip" if dots == 3 else "phone"
                    found.append((kind, at + start, at + end))
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposal."""
    kind, start, end = span
    body = text[start:end]
    groups = re.findall("[0-9]+", body)
    around = re.findall("[a-z]+", text[max(0, start - 40) : start].lower())[-4:]
    digits = "".join(groups)
    return [
        KINDS.index(kind),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0,
        int(digits[:2] or 0),
        len(body) - len(body.rstrip(string.ascii_letters)),
        body.count("("),
        body.count("."),
        body.count("-"),
        float(bool(digits) and luhn(digits)),
        len(groups[1]) if len(groups) > 1 else 0,
        len(_BEFORE.search(text, max(0, start - 12), start).group(1) or ""),
        len(_AFTER.match(text, end).group(1) or ""),
        float(text[max(0, start - 1) : start].isalnum()),
        float(text[end : end + 1].isalnum()),
        *(float(any(w.startswith(word) for w in around)) for word in _CONTEXT),
    ]


class Covered:
    """The parts of a text that spans cover, in order, so that only neighbours are looked at."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def _touched(self, span: Span) -> tuple[int, int]:
        """Which covered parts the span overlaps: from the first to before the last."""
        return bisect_right(self.ends, span[1]), bisect_left(self.starts, span[2])

    def meets(self, span: Span) -> bool:
        first, last = self._touched(span)
        return first < last

    def add(self, span: Span) -> None:
        first, last = self._touched(span)
        self.starts[first:last] = [min([span[1], *self.starts[first:last]])]
        self.ends[first:last] = [max([span[2], *self.ends[first:last]])]


@dataclass
class Selector:
    """The model and the score from which on it selects a proposal."""

    model: Boosted
    threshold: float

    def select(self, text: str, taken: list[Span]) -> list[Span]:
        """Proposals worth redacting that overlap neither ``taken`` nor a better one."""
        covered = Covered()
        for span in taken:
            covered.add(span)
        open_ = [p for p in proposals(text) if not covered.meets(p)]
        if not open_:
            return []
        scores = self.model.predict(np.array([features(text, p) for p in open_], float))
        chosen: list[Span] = []
        for score, span in sorted(zip(-scores, open_)):
            if -score >= self.threshold and not covered.meets(span):
                covered.add(span)
                chosen.append(span)
        return chosen


Example = tuple[list[float], float]


def _judged(before: str, body: str, after: str, label: bool) -> Iterator[Example]:
    """Features and label of the proposals that touch ``body``; only the whole of it can be right."""
    text, start, end = before + body + after, len(before), len(before) + len(body)
    for p in proposals(text):
        if p[1] < end and start < p[2]:
            yield features(text, p), float(label and p[1:] == (start, end))


def generated_examples(per_format: int = 80, seed: int = 7) -> list[Example]:
    """Made-up numbers and addresses in common formats, with and without a word that names them."""
    random = np.random.default_rng(seed)

    def filled(form: str) -> str:
        ranges = {"#": string.digits, "N": "23456789", "a": string.ascii_lowercase}
        return "".join(ranges[c][random.integers(len(ranges[c]))] if c in ranges else c for c in form)

    def with_check_digit(number: str) -> str:
        return next(n for d in string.digits if luhn(_digits(n := number[:-1] + d)))

    rows: list[Example] = []
    for named in (False, True):
        for forms, names, label in (
            (_PHONE_FORMATS, ("phone", "tel", "call", "mobile", "fax", "contact"), True),
            (_NAMED_FORMATS, ("phone", "tel", "call", "mobile", "fax"), named),
            (_OTHER_FORMATS, ("phone", "call", "pay", "host", "contact"), False),
            (_CARD_FORMATS, ("card", "visa", "pay"), True),
            (_CARD_FORMATS, ("card", "visa", "pay"), False),
            (_ADDRESS_FORMATS, ("mail", "contact"), True),
            (_OTHER_AT_FORMATS, ("mail", "contact"), False),
        ):
            for form in forms:
                for _ in range(per_format // 2):
                    body = filled(form)
                    if forms is _CARD_FORMATS:
                        body = with_check_digit(body)
                        if not label:
                            body = body[:-1] + str((int(body[-1]) + 1 + random.integers(9)) % 10)
                    beside = (filled(("12 ", "# ", "20##-0N-1# ", "1#.0N.20## ")[random.integers(4)]) if random.random() < 0.2 else "")
                    before = filled("aaaa aaaaa ") + ("" if named else beside) + (names[random.integers(len(names))] + (": ", " ")[random.integers(2)] if named else "")
                    follows = filled((" 12 ", " # ", " 20##-0N-1# ", " 1#.0N.20## ")[random.integers(4)]) if random.random() < 0.3 else ""
                    rows += _judged(before, body, (follows or (" ", ", ", ".\n")[random.integers(3)]) + filled("aaaa"), label)
    return rows


def text_examples(text: str, reach: int = 64) -> list[Example]:
    """Phone numbers and addresses of a text as no rule accepts them, and its dates and amounts."""
    rows: list[Example] = []
    found = rule_spans(text)
    for kind, start, end in found[:reach]:
        before, body, after = text[max(0, start - 60) : start], text[start:end], text[end : end + 10]
        if kind == "phone" and len(re.findall("[0-9]+", bare := _COUNTRY_CODE.sub("", body))) > 1 and bare != body:
            rows += _judged(before, bare, after, True)
        elif kind == "email":
            rows += _judged(before, body.replace("@", " [at] "), after, True)
    for kind, start, end in proposals(text)[:reach]:
        if _HARMLESS.fullmatch(text, start, end) and all(end <= s or start >= e for _, s, e in found):
            rows.append((features(text, (kind, start, end)), 0.0))
    return rows


def train_selector(docs: DataFrame, *, max_docs: int = 5000, precision: float = 0.99, text_col: str = "text") -> Selector:
    """Learn from generated examples and those in at most ``max_docs`` documents with digits, picked by hash.

    Only features and labels reach the driver. A third of the examples calibrates the threshold.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [row for text in texts(batch, "text") for row in text_examples(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.list_(pa.float64())), pa.array([r[1] for r in rows], pa.float64())],
                names=["features", "label"],
            )

    sample = docs.where(F.col(text_col).rlike("[0-9]{3}")).select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("draw"))
    found = sample_by_hash(sample, max_docs).select("text").mapInArrow(examples, "features array<double>, label double")
    rows = sorted([*generated_examples(), *((list(r.features), r.label) for r in found.collect())])
    x, y = np.array([r[0] for r in rows], float), np.array([r[1] for r in rows])
    held = np.random.default_rng(7).random(len(x)) < 1 / 3
    model = Boosted.fit(x[~held], y[~held], trees=80, depth=4)
    return Selector(model, calibrated_threshold(model.predict(x[held]), y[held], precision))


def find_personal_data(
    docs: DataFrame, selector: Selector | None, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document its ``spans`` (kind, start, end, rule), by kind and start."""
    shared = docs.sparkSession.sparkContext.broadcast(selector)
    span = T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("rule", T.BooleanType()),
        ]
    )
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("spans", T.ArrayType(span))]
    )
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("rule", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = []
            for text in texts(batch, "text"):
                ruled = rule_spans(text)
                added = shared.value.select(text, ruled) if shared.value else []
                marked = [(s, True) for s in ruled] + [(s, False) for s in added]
                spans.append(
                    [
                        {"kind": k, "start": a, "end": b, "rule": r}
                        for (k, a, b), r in sorted(marked, key=lambda m: _by_kind(m[0]))
                    ]
                )
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, arrow)], names=schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(find, schema)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping ones as one."""
    kept, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            kept += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, train_selector(docs))
    ruled = F.filter("spans", lambda s: s["rule"])

    def joined(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter(ruled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(ruled), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
