"""Tokenize text and normalize tokens."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName

# Fragments for regex character classes. A non-breaking space does not count as whitespace. Characters are
# listed individually so that Java matches them with a table lookup; `[^a-zA-Z\s]` is several times slower.
WHITE_SPACE = r" \t\n\x0B\f\r"
ASCII_LETTERS = string.ascii_letters
UNICODE_LETTERS = r"\p{L}"


def find_tokens(text: ColumnOrName, min_length: int = 1) -> Column:
    """Split text on ASCII whitespace and return the array of tokens with at least `min_length` characters."""
    return F.regexp_extract_all(text, F.lit(rf"\S{{{max(min_length, 1)},}}"), 0)


def keep_letters(text: ColumnOrName, letters: str = ASCII_LETTERS) -> Column:
    """Remove all characters except `letters` and whitespace, which is preserved so that whole lines can be cleaned."""
    return F.regexp_replace(text, f"[^{letters}{WHITE_SPACE}]+", "")


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z only. Avoids Spark's `lower`, which takes seconds to load Unicode tables in each new JVM."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower_unicode(text: ColumnOrName) -> Column:
    """Lowercase using the default Unicode rules. Without a collation, `lower` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalize(token: ColumnOrName) -> Column:
    """Normalize a token by keeping only its ASCII letters and lowercasing them."""
    return lower_ascii(keep_letters(token))
