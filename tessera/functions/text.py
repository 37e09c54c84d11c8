"""Splitting text into fields on ASCII white space.

Input files separate fields by runs of ASCII white space: space, tab, line
feed, carriage return, vertical tab and form feed.  Other characters,
including accented or Greek letters and Unicode spaces, belong to fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters, as a regex character class body.
WHITESPACE_CLASS = r" \t\n\r\x0B\f"

_FIELD = f"[^{WHITESPACE_CLASS}]+"
_EDGES = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def ascii_fields(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters, as ``array<string>``.

    Leading and trailing white space yield no empty field; a null text
    yields null, so ``F.size`` of it is -1 and it never counts as a field.
    """
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(_FIELD), 0)


def trim_ascii(text: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, _EDGES, "")
