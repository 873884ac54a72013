"""Column expressions that read structure out of free-text detector labels.

Labels look like ``Luggage, Green, 350mm``, ``red backpack`` or ``Trolley 900 mm``.
Every rule works on the upper-cased label (full Unicode case mapping) split into
maximal runs of the ASCII letters A-Z, so case, spaces and punctuation never
matter, while full-width or accented letters never form part of a word.

All functions return JVM-side expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five standard object types of the detection metadata standard.
OBJECT_TYPES = ("LUGGAGE", "BACKPACK", "TRASHBIN", "TROLLEY", "BICYCLE")
# Known misspellings in labels and the type each one means.
TYPE_ALIASES = {"THRASHBIN": "TRASHBIN"}
# Colour words recognised in labels.
COLOURS = (
    "RED",
    "GREEN",
    "BLUE",
    "BLACK",
    "GREY",
    "GRAY",
    "WHITE",
    "YELLOW",
    "SILVER",
    "ORANGE",
    "BROWN",
)

_RUN = "[A-Z]+"
# Digits followed by MM, directly or after one space.
_SIZE = "([0-9]+) ?MM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_label(label: Column | str) -> Column:
    """The label upper-cased with full Unicode case mapping (``ß`` becomes ``SS``)."""
    return F.upper(_col(label))


def _found_word(label: Column | str, words: Iterable[str]) -> Column:
    """First maximal A-Z run of the upper-cased label that is one of ``words``, else the empty string.

    A run is maximal when no ASCII capital letter touches it on either side, so the
    look-arounds make ``BICYCLES`` or ``TRASH BIN`` fail to match ``BICYCLE`` or ``TRASHBIN``.
    """
    alternatives = "|".join(sorted(set(words), key=lambda w: (-len(w), w)))
    pattern = f"(?<![A-Z])({alternatives})(?![A-Z])"
    return F.regexp_extract(upper_label(label), pattern, 1)


def leading_word(label: Column | str) -> Column:
    """First maximal run of A-Z in the upper-cased label, else null: ``Luggage, Green`` -> ``LUGGAGE``."""
    return F.nullif(F.regexp_extract(upper_label(label), _RUN, 0), F.lit(""))


def object_type(
    label: Column | str,
    vocabulary: Iterable[str] = OBJECT_TYPES,
    aliases: Mapping[str, str] = TYPE_ALIASES,
) -> Column:
    """Standard object type named by the first word of the label that is in the vocabulary.

    Aliases are extra words that mean a vocabulary type. Labels with no such word,
    and null labels, give null. The label is searched once; its word is looked up.
    """
    meaning = {w: w for w in vocabulary} | dict(aliases)
    return F.create_map(*[F.lit(x) for pair in meaning.items() for x in pair])[_found_word(label, meaning)]


def colour(label: Column | str, colours: Iterable[str] = COLOURS) -> Column:
    """First word of the label that is a known colour, else null."""
    return F.nullif(_found_word(label, colours), F.lit(""))


def size_mm(label: Column | str) -> Column:
    """Size in millimetres: the first digits followed by ``MM`` (directly or after one space).

    Null when the label has none, or when the number does not fit a 32-bit integer.
    """
    digits = F.nullif(F.regexp_extract(upper_label(label), _SIZE, 1), F.lit(""))
    return digits.try_cast("int")


def cleaned_item(label: Column | str) -> Column:
    """Item of a label for the cleaned ranking: its object type, else its leading word, else null."""
    return F.coalesce(object_type(label), leading_word(label))


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points, spaces included; null stays null."""
    return F.char_length(_col(text))
