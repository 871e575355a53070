"""Parsing of text as the statistics source sends it.

All parsing is done with built-in Spark expressions (regular expressions and
``try_cast``), so it stays inside whole-stage codegen and never fails a job on a
bad value: anything unreadable becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space around keys and numbers: the Unicode
# White_Space set plus the ASCII information separators U+001C..U+001F
# (which Python's str.strip also removes).  Written as a regex class that
# both Java and RE2 regular expressions accept.
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as one string, for btrim (much cheaper than a regex).
WHITESPACE_CHARS = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.  Nothing else ('-', 'NaN', 'inf', '1,234').
# White space may surround it.
DECIMAL_PATTERN = rf"^{WHITESPACE_CLASS}*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{WHITESPACE_CLASS}*$"

# A game date: 'YYYY-MM-DD', optionally followed by a time of day ' HH:MM:SS', and nothing after it.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

_LONG_LIMIT = 9.2e18


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; keep case and inner text.

    btrim compares every outer character with the whole list, so texts that begin and
    end with a printable ASCII character, as most do, are told by two comparisons.
    """
    s = F.col(c) if isinstance(c, str) else c
    last = F.substring(s, -1, 1)
    bare = (s >= "!") & (s < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(bare, s).otherwise(F.btrim(s, F.lit(WHITESPACE_CHARS)))


def entity_key(c: Column | str) -> Column:
    """Stripped key text, NULL when nothing is left."""
    s = strip_outer_space(c)
    return F.when(s != "", s)


def decimal_text(text: Column) -> Column:
    """Double of decimal text with or without outer white space (may be infinite); NULL when not a decimal.

    The cast itself skips ASCII white space, so only numbers amid other white space are stripped.
    """
    number = F.coalesce(text.try_cast("double"), F.btrim(text, F.lit(WHITESPACE_CHARS)).try_cast("double"))
    return F.when(text.rlike(DECIMAL_PATTERN), number)


def finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def finite_number(c: Column | str) -> Column:
    """Read text as a decimal number; NULL for anything else or a non-finite result.

    The pattern admits only plain decimals, so the cast cannot produce NaN;
    an exponent too large for a double gives infinity, which is dropped.
    For many columns at once prefer the staged form of ``conform_feed``.
    """
    return finite(decimal_text(F.col(c) if isinstance(c, str) else c))


def whole_number(x: Column) -> Column:
    """BIGINT of a double that is a whole number within range, else NULL."""
    return F.when((x == F.floor(x)) & (F.abs(x) < _LONG_LIMIT), x.cast("long"))


def feed_date(c: Column | str) -> Column:
    """Calendar date of 'YYYY-MM-DD[ HH:MM:SS]' text; NULL for junk or impossible dates."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike(DATE_PATTERN), F.substring(s, 1, 10).try_cast("date"))


def nan_to_null(c: Column) -> Column:
    """Turn a floating NaN into NULL (Spark orders NaN above every number)."""
    return F.when(~F.isnan(c), c)
