"""Text expressions: header-name normalisation, whole numbers, labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# An optional '-' and ASCII digits, up to the very end: '$' would allow a line end after them.
WHOLE_NUMBER = r"\A-?[0-9]+\z"

_NON_WORD = re.compile(r"[^a-z0-9]+")


def snake_name(name: str) -> str:
    """Column name for a published header: lower case, each run of other characters one '_'."""
    return _NON_WORD.sub("_", name.lstrip(BOM).lower()).strip("_")


def snake_name_col(c: Column) -> Column:
    """``snake_name`` as a Spark expression, for header arrays held in tables."""
    lowered = F.lower(F.regexp_replace(c, "^" + BOM, ""))
    return F.regexp_replace(F.regexp_replace(lowered, "[^a-z0-9]+", "_"), "^_+|_+$", "")


def empty_to_null(c: Column) -> Column:
    """An empty field is a missing value."""
    return F.nullif(c, F.lit(""))


def is_whole_number(c: Column) -> Column:
    """True when the text, trimmed of spaces, is an optional '-' then ASCII digits."""
    return F.trim(c).rlike(WHOLE_NUMBER)


def whole_number(c: Column) -> Column:
    """The integer a cell spells, or NULL for blanks, suppression marks and words.

    NULL stays distinct from 0. Values too large for a long are NULL as well.
    """
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(WHOLE_NUMBER), trimmed.try_cast("bigint"))


def bracket_label(name: Column, code: Column) -> Column:
    """``NAME[CODE]`` with no space; a missing name gives ``[CODE]``."""
    return F.concat_ws("", name, F.lit("["), code, F.lit("]"))


def capitalize(c: Column) -> Column:
    """First character upper case, the rest lower case (not per word)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def last_path_segment(c: Column) -> Column:
    """Text after the final '/'."""
    return F.substring_index(c, "/", -1)
