"""Tokenizers and token classes for the word-count jobs.

Four tokenizers are kept as named modes because the jobs that use them
differ on empty tokens and case:

``whitespace``      maximal runs of characters other than space, tab, newline,
                    carriage return and form feed, lower-cased; never empty.
``space``           split at every single space, empty tokens kept, case kept
                    (``" A  b "`` -> ``"", "A", "", "b", ""``).
``space_nonempty``  as ``space`` with empty tokens dropped.
``space_trim_end``  trailing spaces removed first, then as ``space``; a non-empty
                    line of only spaces gives no token, an empty line one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters that separate words: space, tab, newline, carriage return, form feed.
WHITESPACE = "[ \t\n\r\f]+"
# A plain token holds only ASCII letters and digits; any other character makes it special.
SPECIAL_CHAR = "[^A-Za-z0-9]"

MODES = ("whitespace", "space", "space_nonempty", "space_trim_end")


def lower_each(text: Column) -> Column:
    """Lower case character by character: a final capital sigma becomes an ordinary one, and a dotted capital i a plain i."""
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))


def tokenize(line: Column, mode: str = "whitespace") -> Column:
    """An array of tokens of ``line`` under ``mode``."""
    if mode == "whitespace":
        return F.filter(F.split(lower_each(line), WHITESPACE, -1), lambda t: t != "")
    if mode == "space":
        return F.split(line, " ", -1)
    if mode == "space_nonempty":
        return F.filter(F.split(line, " ", -1), lambda t: t != "")
    if mode == "space_trim_end":
        trimmed = F.rtrim(line)
        return (F.when(line == "", F.array(F.lit("")))
                .when(trimmed == "", F.array().cast("array<string>"))
                .otherwise(F.split(trimmed, " ", -1)))
    raise ValueError(f"unknown tokenizer {mode!r}; choose one of {MODES}")


def is_special(token: Column) -> Column:
    """True when the token holds a character outside ASCII letters and digits."""
    return token.rlike(SPECIAL_CHAR)
