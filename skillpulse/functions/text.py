"""Markup removal and text normalization as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, so that Java's regex engine
# collapses the same runs (Java's plain \s misses the no-break space).
WHITESPACE = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WS_RUN = f"[{WHITESPACE}]+"
TAG = r"<[^>]+>"
# What separates the words of normalized text: everything but Latin and basic
# Cyrillic letters, digits and the three symbols that appear in skill names.
# Ranges of what is meant run several times faster in Java than a negated class.
SEPARATORS = r"[\x00-\x22\x24-\x2A\x2C\x2D\x2F\x3A-\x40\x5B-\x60\x7B-\x{40F}\x{450}-\x{10FFFF}]+"


def _text(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def remove_tags(col: Column | str) -> Column:
    """Delete tags; null gives ''."""
    c = F.coalesce(_text(col), F.lit(""))
    # Looking for one character is far cheaper than a regex.
    return F.when(c.contains("<"), F.regexp_replace(c, TAG, "")).otherwise(c)


def strip_html(col: Column | str) -> Column:
    """Delete tags, collapse whitespace runs to one space, trim; null gives ''."""
    return F.trim(F.regexp_replace(remove_tags(col), WS_RUN, " "))


def normalize_text(col: Column | str) -> Column:
    """Lower-cased text with only letters, digits and ``+#.`` kept, one space between words."""
    return F.trim(F.lower(F.regexp_replace(remove_tags(col), SEPARATORS, " ")))


def word_count(col: Column | str) -> Column:
    """Number of space-separated words of an already collapsed, trimmed text."""
    c = _text(col)
    return F.when(c == "", F.lit(0)).otherwise(F.size(F.split(c, " "))).cast("int")


def title_case(col: Column | str) -> Column:
    """Capitalize the first letter of each word, lower-casing the rest."""
    return F.initcap(_text(col))
