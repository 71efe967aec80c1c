"""Tokenizing text lines into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters, digits and underscores after
# lower-casing; every other character (accented, Cyrillic or CJK letters,
# emoji, punctuation, white space) separates tokens.
TOKEN_SEPARATOR = r"[^A-Za-z0-9_]+"


def tokens(text: Column) -> Column:
    """The non-empty tokens of ``text`` in order (an empty array for NULL text)."""
    parts = F.split(F.lower(text), TOKEN_SEPARATOR)
    return F.coalesce(F.filter(parts, lambda t: F.length(t) > 0), F.array().cast("array<string>"))
