"""Column expressions for the chat log's dirty text fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"
NO_WORD = r"[^\p{L}\p{Nd}]+"
# Every three characters of words set apart by two spaces, but for those that reach from one word into the next.
# The search also stops at the second half of characters beyond U+FFFF, where no trigram starts.
WORD_TRIGRAM = r"(?=(  [^ ]| [^ ].|[^ \uDC00-\uDFFF][^ ].))"

# Private-use placeholders for escaped LIKE characters while patterns are rewritten.
ESCAPED_PERCENT, ESCAPED_UNDERSCORE, ESCAPED_BACKSLASH = "\ue000", "\ue001", "\ue002"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.btrim(c, F.lit(" "))


def has_content(c: Column) -> Column:
    """True when the text is non-null and non-empty after stripping spaces; never null."""
    return F.coalesce(strip_spaces(c) != F.lit(""), F.lit(False))


def normalized_sender(c: Column) -> Column:
    return F.lower(strip_spaces(c))


def is_sender(c: Column, who: str) -> Column:
    """True when the space-stripped, lower-cased sender equals ``who``; never null."""
    return F.coalesce(normalized_sender(c) == F.lit(who), F.lit(False))


def matches(c: Column, like_pattern: str) -> Column:
    """Case-insensitive LIKE against a constant pattern; null input is no match."""
    return F.coalesce(c.ilike(like_pattern), F.lit(False))


def contains_pattern(name: Column) -> Column:
    """LIKE pattern matching any text that contains ``name``.

    The name is used as stored: outer spaces are kept, ``%`` and ``_`` stay
    wildcards and a backslash makes the next character literal. Spark rejects an
    escape before an ordinary character, so such backslashes are dropped first
    (the character then matches itself, which is what the escape meant).
    """
    p = F.concat(F.lit("%"), name, F.lit("%"))
    # Pair escapes from left to right: escaped backslashes first, then the
    # escaped wildcards, protected by private-use placeholders.
    p = F.regexp_replace(p, r"\\\\", ESCAPED_BACKSLASH)
    p = F.regexp_replace(p, r"\\%", ESCAPED_PERCENT)
    p = F.regexp_replace(p, r"\\_", ESCAPED_UNDERSCORE)
    p = F.regexp_replace(p, r"(?s)\\(.)", "$1")
    p = F.regexp_replace(p, ESCAPED_PERCENT, r"\\%")
    p = F.regexp_replace(p, ESCAPED_UNDERSCORE, r"\\_")
    return F.regexp_replace(p, ESCAPED_BACKSLASH, r"\\\\")


def word_trigrams(text: Column) -> Column:
    """Ordered trigrams of the words of ``text``, as a similarity search sees them.

    The text is lower-cased and split into words; each word is padded with two
    spaces in front and one behind and every three-character window is taken,
    so a word of n characters gives n + 1 trigrams. Null text gives an empty
    array.
    """
    spaced = F.concat(F.lit("  "), F.regexp_replace(F.lower(text), NO_WORD, "  "), F.lit(" "))
    return F.coalesce(F.regexp_extract_all(spaced, F.lit(WORD_TRIGRAM), 1), F.array().cast("array<string>"))


def phone_key(phone: Column) -> Column:
    """Phone digits for linking contacts: drop a trailing ``.0``, keep ASCII digits."""
    digits = F.regexp_replace(F.regexp_replace(phone, r"\.0$", ""), r"[^0-9]", "")
    return F.when(digits != F.lit(""), digits)
