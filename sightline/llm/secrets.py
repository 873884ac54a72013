"""Secret scans: strings that look like credentials, with false alarms removed.

Patterns propose every long unbroken string, every quoted value assigned to a
name, and unquoted values assigned to a name such as ``token``; values have 8
characters at least and no spaces. Most of these are harmless: long words, ids,
checksums. A random forest trained on labelled findings and generated examples
decides, from the string's length, its character transitions, how much of it is
ordinary words, the path it comes from and the words beside it.

Cases: a missing or empty text has no findings. Positions count code points, ends
are exclusive.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sightline.llm.tables import read_table, slices, store, texts
from sightline.llm.trees import Forest

#: Names that credentials are assigned to.
CREDENTIAL_NAMES = "token|secret|passw|pwd|key|auth(?!or(?!i))|credential|bearer"
_CREDENTIAL = re.compile(CREDENTIAL_NAMES)
#: Names whose values are secret even if they are plain words.
_PASSWORD = re.compile("secret|passw|pwd|credential")
_PLACEHOLDER = re.compile(r"(?i)^[<$%{\[(]|[(\[{]|^your|example|placeholder|changeme|environ|getenv|xxxx|\*\*\*\*")
_ASSIGNS = re.compile("=>|:=|=|:")
_NAME = re.compile(r"[A-Za-z0-9_.-]+[\"']?[ \t]{0,3}$")
_ASSIGNED_BEFORE = re.compile(r"[=:>]\s*(?:(?:bearer|basic) )?[\"']?\s*$")
_UNQUOTED = re.compile(r"[ \t]{0,3}(?:(?:[Bb]earer|[Bb]asic) )?([^\s\"'=:>]\S{7,})")
_ASSIGNED = re.compile(r"([A-Za-z_][A-Za-z0-9_-]{0,40})\"?\s{0,3}(?:=>|:=|=|:)\s{0,3}[\"']([^\s\"']{8,})[\"']")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
_RISKY_PATHS = re.compile(r"(?i)\.env|config|settings|secret|credential|\.ya?ml|\.ini|\.pem|\.json|\.sh\b")
_SAFE_PATHS = re.compile(r"(?i)test|example|sample|fixture|mock|docs?/")
FINDING = "start long, end long, value string, before string, after string"


def _unquoted(text: str) -> Iterator[tuple[int, int]]:
    """Places of unquoted values after the name of a credential, without closing punctuation."""
    end = 0
    for m in _ASSIGNS.finditer(text):
        if m.start() < end:
            continue
        name = _NAME.search(text[max(0, m.start() - 44) : m.start()])
        if name and _CREDENTIAL.search(name.group().lower()) and (value := _UNQUOTED.match(text, m.end())):
            end = value.end()
            if len(bare := value.group(1).rstrip(",;)]}\"'")) >= 8:
                yield value.start(1), value.start(1) + len(bare)


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Places of strings that may be secrets, each once."""
    seen = {*(m.span(2) for m in _ASSIGNED.finditer(text)), *_unquoted(text)} if "=" in text or ":" in text else set()
    seen.update(m.span() for m in _LONG.finditer(text))
    yield from sorted(seen)


def common_words(docs: DataFrame, *, text_col: str = "text", size: int = 5000) -> frozenset[str]:
    """The ``size`` most frequent words of 3 to 12 letters in the whole corpus: a dictionary of its languages."""
    word = F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\b\p{L}{3,12}\b"), F.lit(0)))
    counts = docs.select(word.alias("word")).groupBy("word").count()
    # Stored first: a task picks the words, and no more than these reach the driver.
    return frozenset(r.word for r in store(counts.orderBy(F.desc("count"), "word").limit(size), "secret-words").collect())


def coverage(value: str, words: frozenset[str]) -> float:
    """Share of a string that can be read as words of the dictionary, longest first."""
    low, at, covered = value.lower(), 0, 0
    while at < len(low):
        length = next((n for n in range(min(12, len(low) - at), 2, -1) if low[at : at + n] in words), 0)
        covered += length
        at += length or 1
    return covered / max(1, len(low))


def _kind(c: str) -> str:
    return "d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s"


def features(value: str, before: str, after: str, path: str, words: frozenset[str]) -> list[float]:
    kinds = [_kind(c) for c in value]
    changes = Counter(a + b for a, b in zip(kinds, kinds[1:]))
    pairs = max(1, len(kinds) - 1)
    counts = Counter(value)
    neighbours = re.findall("[a-z]+", before.lower())[-3:]
    return [
        len(value),
        -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values()),
        sum(n for c, n in changes.items() if c[0] != c[1]) / pairs,
        (changes["ld"] + changes["dl"]) / pairs,
        (changes["lu"] + changes["ul"]) / pairs,
        kinds.count("d") / len(kinds),
        kinds.count("s") / len(kinds),
        float(all(c in "0123456789abcdef" for c in value.lower())),
        coverage(value, words),
        float(any(map(_CREDENTIAL.search, neighbours))),
        float(any(map(_PASSWORD.search, neighbours))),
        float(bool(_PLACEHOLDER.search(value))),
        float(bool(_ASSIGNED_BEFORE.search(before.lower()))),
        float(bool(re.match("[\"']", after))),
        float(bool(_RISKY_PATHS.search(path))),
        float(bool(_SAFE_PATHS.search(path))),
    ]


def find_candidates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source"
) -> DataFrame:
    """One row per candidate: doc_id, path, start, end, value and the text beside it."""
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, places = [], []
            for i, text in enumerate(texts(batch, "text")):
                for start, end in candidates(text):
                    rows.append(i)
                    places.append((start, end, text[start:end], text[max(0, start - 40) : start], text[end : end + 20]))
            taken = batch.select(["doc_id", "path"]).take(pa.array(rows, pa.int64()))
            columns = list(zip(*places)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "path", "start", "end", "value", "before", "after"],
            )

    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).alias("doc_id"), path.alias("path"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, f"doc_id {kind}, path string, {FINDING}")


def rule_labelled(findings: DataFrame) -> DataFrame:
    """First labels where nobody has reviewed findings yet.

    True: a mix of letters and digits assigned to a credential's name. False: no
    digits at all, or nothing but digits, and no such name. The rest stays
    unlabelled and is left out.
    """
    named = F.lower("before").rlike(f"({CREDENTIAL_NAMES})[a-z0-9_-]*[\"']?\\s*(=>|:=|=|:)\\s*[\"']?$")
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    label = F.when(named & mixed, True).when(~named & ~mixed, False)
    return findings.withColumn("label", label).where("label IS NOT NULL")


def generated_findings(words: frozenset[str], each: int = 60, seed: int = 7) -> list[tuple[str, str, str, str, bool]]:
    """Made-up findings (value, before, after, path, label) of common kinds, so that a forest exists for any corpus."""
    random = np.random.default_rng(seed)
    vocabulary = sorted(words) if len(words) >= 100 else ["user", "name", "value", "table", "order", "window", "green", "paper", "horse"]
    mixed = string.ascii_letters + string.digits

    def pick(options):
        return options[random.integers(len(options))]

    def drawn(letters: str, least: int, most: int) -> str:
        return "".join(pick(letters) for _ in range(random.integers(least, most + 1) - 2)) + pick(letters[:6]) + pick(letters[-6:])

    def joined(least: int, by: str = "") -> str:
        value = pick(vocabulary)
        while len(value) < least:
            value += by + pick(vocabulary)
        return value

    passwords, keys = ("password", "db_password", "PASSWD", "pwd", "client_secret", "credential"), ("token", "api_key", "auth", "key", "auth_token")
    others, sums = ("title", "name", "class", "label", "path", "url", "version"), ("sha256", "md5", "checksum", "commit", "id", "digest")
    hexes = "abcdef0123456789"
    kinds = (
        (passwords + keys, lambda: drawn(mixed, 8, 40), True),
        (passwords + keys, lambda: drawn(hexes, 24, 64), True),
        (keys, lambda: drawn(hexes, 24, 64), True),
        (keys, lambda: drawn(string.ascii_lowercase + string.digits, 8, 32), True),
        (passwords, lambda: joined(8), True),
        (passwords, lambda: joined(16), True),
        (passwords, lambda: joined(6) + drawn(string.digits, 2, 4) + pick(("", "!", pick(vocabulary))), True),
        (passwords, lambda: drawn(string.digits, 8, 12), True),
        (None, lambda: pick(("ghp_", "AKIA", "sk-", "")) + drawn(mixed, 24, 40), True),
        (None, lambda: joined(20), False),
        (None, lambda: joined(20, pick("_-/")), False),
        (None, lambda: drawn(string.ascii_lowercase, 20, 30), False),
        (None, lambda: drawn(string.digits, 20, 30), False),
        (None, lambda: drawn(hexes, 32, 64), False),
        (sums, lambda: drawn(hexes, 32, 64), False),
        (others, lambda: joined(8, pick(("", "-", "/"))), False),
        (others, lambda: joined(6) + drawn(string.digits, 2, 4), False),
        (keys, lambda: joined(8), False),
        (keys, lambda: joined(8, pick("_-.")), False),
        (keys, lambda: drawn(string.digits, 8, 12), False),
        (passwords + keys, lambda: pick(("${", "<", "{{", "$(", "your_", "os.environ[")) + joined(6, "_") + pick(("}", ">", ")", "]")), False),
    )
    rows = []
    for names, value, label in kinds:
        for _ in range(each):
            before, after = joined(12, " ") + " ", " " + pick(vocabulary)
            if names:
                quote = pick(("", "'", '"'))
                before, after = before + pick(names) + pick(("=", " = ", ": ")) + quote, quote + after
            elif random.random() < 0.2:
                before += pick(("the secret ", "a password ", "key "))
            rows.append((value(), before[-40:], after[:20], pick(("", "web", "app/.env", "docs/a.md")), label))
    return rows


def sample_labelled(labelled: DataFrame, max_findings: int) -> list[Row]:
    """Up to half of ``max_findings`` values per label, picked by hash; a repeated value counts once."""
    columns = [F.substring(c, 1, 4096).alias(c) for c in ("value", "before", "after", "path")]
    rows = labelled.select(F.xxhash64("value").alias("draw"), "label", F.struct(*columns).alias("finding"))
    distinct = rows.groupBy("draw", "label").agg(F.min("finding").alias("finding"))
    halves = [distinct.where(F.col("label") == label).orderBy("draw").limit(max_findings // 2) for label in (True, False)]
    return store(halves[0].unionByName(halves[1]).select("draw", "finding.*", "label"), "secret-sample").orderBy("label", "draw").collect()


def train_forest(labelled: DataFrame, words: frozenset[str], max_findings: int = 20_000) -> Forest:
    """Fit on generated findings and a sample of labelled ones (value, before, after, path, label)."""
    rows = sample_labelled(labelled, max_findings)
    known = [*generated_findings(words), *((r.value, r.before, r.after, r.path, bool(r.label)) for r in rows)]
    x = np.array([features(v, b or "", a or "", p or "", words) for v, b, a, p, _ in known], float)
    return Forest.fit(x, np.array([k[-1] for k in known]))


def score_findings(findings: DataFrame, forest: Forest, words: frozenset[str]) -> DataFrame:
    """``findings`` with ``probability`` of being a real secret."""
    shared = findings.sparkSession.sparkContext.broadcast((forest, words))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, words = shared.value
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("value", "before", "after", "path")))
            x = np.array([features(v, b or "", a or "", p or "", words) for v, b, a, p in rows], float)
            chance = forest.predict(x) if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance, pa.float64())], names=[*batch.schema.names, "probability"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in findings.schema)
    return findings.mapInArrow(score, f"{fields}, probability double")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely secrets in all documents: where they are, and how likely. Values are given as digests only."""
    docs = read_table(spark, tables_dir, "documents")
    findings, words = store(find_candidates(docs), "secret-candidates"), common_words(docs)
    scored = score_findings(findings, train_forest(rule_labelled(findings), words), words)
    return scored.where("probability >= 0.5").select(
        "doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "probability"
    )
