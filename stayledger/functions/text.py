"""Text column expressions: white-space trimming, blank handling and LIKE-style search."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a browser's String.trim sees it: ASCII spaces and controls, every Unicode
# space separator, line and paragraph separators, and the byte-order mark U+FEFF.
WS = r"[\s\p{Z}\x{FEFF}]"


def trim_ws(c: Column) -> Column:
    """Trim white space at both ends, tabs, line breaks and Unicode spaces included."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with empty text as NULL."""
    return F.nullif(trim_ws(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """NULL or nothing but white space."""
    return F.coalesce(trim_ws(c) == F.lit(""), F.lit(True))


def like_pattern(text: str) -> str:
    """Java regex equivalent of SQL ``LIKE '%text%'`` with ASCII-only case folding.

    ``%`` matches any run and ``_`` any one character; ASCII letters match either case
    and every other character only itself, as SQLite's LIKE does.
    """
    out = []
    for ch in text:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isascii() and ch.isalpha():
            out.append(f"[{ch.lower()}{ch.upper()}]")
        else:
            out.append(re.escape(ch) if ch.isascii() else ch)
    return "(?s)" + "".join(out)


def like_contains(c: Column, text: str) -> Column:
    """True when ``c`` matches ``LIKE '%text%'``; NULL text never matches."""
    return F.coalesce(c.rlike(like_pattern(text)), F.lit(False))


def contains_ci(c: Column, text: str) -> Column:
    """Literal substring test ignoring case (Unicode lower case); ``%`` and ``_`` are plain."""
    return F.coalesce(F.instr(F.lower(c), text.lower()) > 0, F.lit(False))
