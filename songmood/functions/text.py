"""Column functions for lyrics text and match keys.

All of them are built from Spark's JVM-side expressions, so they stay inside
whole-stage code generation and never leave the executor's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters that are not white space, where white
# space is Java's \s plus every Unicode separator (\p{Z}, which covers U+00A0,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000), U+000B,
# U+001C-U+001F and U+0085: the same set that Python's str.split() uses.
WORD_PATTERN = r"[^\s\p{Z}\x0B\x1C-\x1F\x85]+"

# Runs of characters that are neither letters nor digits, in any script.
NON_ALNUM_RUN = r"[^\p{L}\p{N}]+"

# A bracketed section tag: from '[' to the nearest following ']'.
SECTION_TAG = r"\[[^\]]*\]"


def match_key(c: Column) -> Column:
    """Normalized lookup key: lower case, each run of non-alphanumerics
    replaced by one space, then trimmed.  Null stays null."""
    return F.trim(F.regexp_replace(F.lower(c), NON_ALNUM_RUN, " "))


def main_artist(c: Column) -> Column:
    """The credit up to its first ' featuring ', ' feat. ' or ' & ', in any case."""
    return F.regexp_replace(c, r"(?is) (featuring|feat\.|&) .*", "")


def drop_header_line(c: Column) -> Column:
    """Everything after the first line feed; '' when there is none; null stays null."""
    return F.when(c.isNotNull(), F.coalesce(F.get(F.split(c, "\n", 2), 1), F.lit("")))


def flatten_lines(c: Column, sep: str = " ") -> Column:
    """Replace every line feed with ``sep`` (one space by default)."""
    return F.replace(c, F.lit("\n"), F.lit(sep))


def strip_section_tags(c: Column) -> Column:
    """Remove each '[' ... nearest ']' span; nothing else changes."""
    return F.regexp_replace(c, SECTION_TAG, "")


def clean_text(raw: Column) -> Column:
    """Raw lyrics page to scoring text: header line dropped, lines joined, tags removed."""
    return strip_section_tags(flatten_lines(drop_header_line(raw)))


# Runs of white space, the complement of a word.  The ranges hold all white
# space; a letter outside them is told by these alone, without the longer test.
SPACE_RUN = r"[\x00-\x20\x7F-\x{3000}&&[\s\p{Z}\x0B\x1C-\x1F\x85]]+"


def words(c: Column) -> Column:
    """Array of the words of ``c`` in text order (empty array for no words).

    Splitting on white-space runs and dropping the empty edge pieces gives
    the maximal runs of WORD_PATTERN, faster than extracting them."""
    return F.array_remove(F.split(c, SPACE_RUN), "")


def is_upper(c: Column) -> Column:
    """Python's str.isupper(): no lower-case letter and at least one cased letter."""
    return (F.upper(c) == c) & (F.lower(c) != c)


def count_char(c: Column, ch: str) -> Column:
    """Number of occurrences of the single character ``ch`` in ``c``."""
    return F.char_length(c) - F.char_length(F.replace(c, F.lit(ch), F.lit("")))


def has_text(c: Column) -> Column:
    """True when ``c`` is neither null nor the empty string."""
    return c.isNotNull() & (c != "")
