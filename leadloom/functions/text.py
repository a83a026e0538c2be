"""Column expressions for text cleanup, shared by every domain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace, as Python's str.split() and str.strip() see it.
WS = r"(?U)\s"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs and newlines too)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c) -> Column:
    """Collapse whitespace runs to one space and trim, as ``' '.join(s.split())``."""
    return F.trim(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def blank_to_null(c) -> Column:
    """'' becomes NULL, so truthiness chains become ``coalesce`` chains."""
    c = col_(c)
    return F.when(c != "", c)


def first_filled(*cols) -> Column:
    """First value that is neither NULL nor '' (Python's ``a or b or c``)."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def is_blank(c) -> Column:
    """NULL or ''; a lone space is not blank."""
    c = col_(c)
    return c.isNull() | (c == "")


def html_escape(c) -> Column:
    """Escape the five HTML special characters, '&' first; NULL stays NULL."""
    c = col_(c)
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def word_count(c) -> Column:
    """Whitespace-separated tokens; a hyphenated token is one word."""
    return F.coalesce(F.regexp_count(col_(c), F.lit(r"\S+")), F.lit(0))
