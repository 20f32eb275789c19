"""Text predicates and list splitting for the hand-typed order and courier data."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing_text(c: Column) -> Column:
    """True when a text value stands for "nothing": NULL, or any spelling of null.

    The raw tables write a missing value as NULL, `null`, `NULL` or `null `;
    any text containing `null` in any case counts.
    """
    return c.isNull() | F.lower(c).contains("null")


def name_equals(c: Column, name: str) -> Column:
    """Name comparison that ignores case and trailing spaces, as a case-insensitive
    collation with padded equality would. `Sushi` and `sushi ` equal `sushi`."""
    return F.lower(F.rtrim(c)) == F.lit(name.rstrip().lower())


def split_tokens(c: Column, sep: str = ",") -> Column:
    """Array of the separated tokens of `c`, each trimmed of spaces.

    An empty text gives one empty token, and repeated tokens are kept, so the
    array has exactly one element per separated piece of the text. Spaces
    are removed around separators with a regular expression rather than a
    per-element function, so the expression stays in generated code.
    """
    sep_re = re.escape(sep)
    return F.split(F.regexp_replace(F.trim(c), f" *{sep_re} *", sep), sep_re, -1)


def nonblank_tokens(c: Column, sep: str = ",") -> Column:
    """`split_tokens` without blank tokens: the ids actually listed."""
    return F.filter(split_tokens(c, sep), lambda t: t != F.lit(""))
