"""String column helpers that reproduce Python's text semantics with native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.split() treat as white space: the ASCII
# controls U+0009..U+000D and U+001C..U+001F, the space, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE) + "]"
FIRST_TOKEN = "^[^" + _WS_CLASS[1:-1] + "]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space as Python's str.strip() does; null stays null."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def strip_upper(c: str | Column) -> Column:
    return F.upper(strip(c))


def capitalize(c: str | Column) -> Column:
    """First character upper-cased, the rest lower-cased (Python's str.capitalize)."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def null_if_in(c: str | Column, tokens) -> Column:
    """Null when the value is exactly one of ``tokens`` (the input is referenced once)."""
    return F.get(F.array_except(F.array(col(c)), F.array(*[F.lit(t) for t in tokens])), 0)


def quote(text: str) -> str:
    """``text`` as a literal inside a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def ends_with(c: str | Column, suffix: str) -> Column:
    return col(c).endswith(suffix)


def digits_only(c: str | Column) -> Column:
    """True when the text is non-empty and made only of ASCII digits; null input gives false."""
    return F.coalesce(col(c).rlike(r"\A[0-9]+\z"), F.lit(False))


def first_six_digits(c: str | Column) -> Column:
    """The first run of six consecutive ASCII digits, or null."""
    return F.nullif(F.regexp_extract(col(c), "([0-9]{6})", 1), F.lit(""))
