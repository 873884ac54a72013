"""Chat formatting: conversations of any known layout become one training text each.

Data sets store conversations as prompt and response columns, as instructions,
as lists of messages, or as one row per turn. The nested field paths of a
table's schema are hashed, and the hash selects a declarative mapping from the
layout to canonical turns (role, text). Columns that a layout doesn't use are
ignored.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. A backslash is put
into any control string that a text itself contains, and before each backslash,
so texts can't forge turns and can be read back exactly; roles are URL-encoded.

Cases: a missing text or role is empty; a missing or empty list of messages
gives an empty text. Turns are ordered by number (missing ones last), then role
and text; repeated rows stay. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.tables import read_table

START, END = "<|im_start|>", "<|im_end|>\n"
#: A backslash, or the place after the first character of a control string of common chat templates.
_TO_ESCAPE = r"\\|(?<=<)(?=\||/?s>|</?SYS>)|(?<=\[)(?=/?INST\])"
#: Names that data sets give to the roles ``user`` and ``assistant``.
_ROLES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text")
    )


def _standard(role: Column) -> Column:
    names = F.create_map(*[F.lit(x) for pair in _ROLES.items() for x in pair])
    return F.coalesce(names[F.coalesce(role, F.lit(""))], role)


def _fields(*turns: tuple[str, str]) -> Callable[[set[str]], Column]:
    """Turns from single columns; optional ones are left out where missing."""

    def build(present: set[str]) -> Column:
        made = [F.when(F.col(c).isNotNull() | F.lit(r != "system"), _turn(r, F.col(c))) for r, c in turns if c in present]
        return F.filter(F.array(*made), lambda t: t.isNotNull())

    return build


def _instruction(present: set[str]) -> Column:
    parts = [F.col(c) for c in ("instruction", "input") if c in present]
    question = F.concat_ws("\n\n", *[F.when(p != "", p) for p in parts])
    return F.array(_turn("user", question), _turn("assistant", F.col("output")))


def _messages(column: str, role: str, text: str) -> Callable[[set[str]], Column]:
    return lambda present: F.transform(
        F.coalesce(F.col(column), F.array()), lambda m: _turn(_standard(m[role]), m[text])
    )


@dataclass(frozen=True)
class Layout:
    """Field paths that a layout has, those it may have, and its turns as a column.

    ``turns`` is None for tables with one row per turn, which are grouped.
    """

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    turns: Callable[[set[str]], Column] | None = None


LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), turns=_messages("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), turns=_messages("conversations", "from", "value")),
    Layout(("conv_id", "turn", "role", "text")),
    Layout(("instruction", "output"), ("input",), _instruction),
    Layout(
        ("prompt", "response"),
        ("system",),
        _fields(("system", "system"), ("user", "prompt"), ("assistant", "response")),
    ),
)


def field_paths(kind: T.DataType, path: str = "") -> Iterator[str]:
    """Paths of all leaf fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        for f in kind.fields:
            yield from field_paths(f.dataType, f"{path}.{f.name}".lstrip("."))
    elif isinstance(kind, T.ArrayType):
        yield from field_paths(kind.elementType, f"{path}[]")
    else:
        yield path


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _known_layouts() -> dict[str, tuple[Layout, set[str]]]:
    return {
        fingerprint(paths := {*layout.required, *extra}): (layout, paths)
        for layout in LAYOUTS
        for n in range(len(layout.optional) + 1)
        for extra in combinations(layout.optional, n)
    }


def select_layout(schema: T.StructType) -> tuple[Layout, set[str]]:
    """The first layout whose fields, hashed as this schema has them, are a known fingerprint."""
    paths, known = set(field_paths(schema)), _known_layouts()
    for layout in LAYOUTS:
        if found := known.get(fingerprint(paths & {*layout.required, *layout.optional})):
            return found
    raise ValueError(f"no chat layout has the fields {sorted(paths)}")


def canonical_turns(table: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(``conv_id``, ``turns``) of a table in any known layout; turns are (role, text)."""
    layout, present = select_layout(table.schema)
    if layout.turns:
        return table.select(F.col(id_col).alias("conv_id"), layout.turns(present).alias("turns"))
    ordered = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", _turn(F.col("role"), F.col("text")).alias("said")
    )
    rows = table.groupBy("conv_id").agg(F.sort_array(F.collect_list(ordered)).alias("rows"))
    return rows.select("conv_id", F.col("rows.said").alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _TO_ESCAPE, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(table: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One training text per conversation, as ``segments`` of (text, loss).

    The segments joined are the formatted text; a model learns from those with
    ``loss``, which are the assistant's texts.
    """
    mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                mark(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))),
                F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
                mark(F.lit(END)),
            ),
        )
    )
    return canonical_turns(table, id_col).select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    pieces = F.split(formatted, F.lit(r"\Q" + END + r"\E"))
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            F.url_decode(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text"),
        ),
    )


def chat_digests(table: DataFrame) -> DataFrame:
    """Digests of what can be read back from the formatted conversations of ``table``."""
    chats = format_chats(table).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("learnt"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations as training texts with their loss segments."""
    return format_chats(read_table(spark, tables_dir, "conversations"))
