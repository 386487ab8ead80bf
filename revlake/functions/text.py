"""Tokenizing and word counting as native expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lowercase, then split at every ASCII whitespace character.

    Same result as MLlib's ``Tokenizer``: leading and inner empty tokens stay,
    trailing ones go, blank text gives no tokens and the empty string gives one
    empty token.  No-break and other non-ASCII spaces do not split.
    """
    c = _col(text)
    trimmed = F.regexp_replace(F.lower(c), r"\s+\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"\s", -1))
    )


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-White_Space characters (Unicode)."""
    return F.regexp_count(_col(text), F.lit(r"(?U)\S+")).cast("int")
