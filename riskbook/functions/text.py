"""Text helpers for names and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: control characters such as tabs, the next-line character
# and all separators; zero-width characters are not white space.
_WS = r"[\s\x{85}\p{Z}]"


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def strip_notes(col: Column) -> Column:
    """Remove every parenthesised note '(...)' (shortest match, no nesting),
    then strip white space at both ends."""
    return strip_ws(F.regexp_replace(strip_ws(col), r"\([^)]*\)", ""))


def pad_code(col: Column, width: int = 6) -> Column:
    """Left-pad a code with zeros to ``width`` characters; longer codes stay."""
    return F.when(F.length(col) < width, F.lpad(col, width, "0")).otherwise(col)
