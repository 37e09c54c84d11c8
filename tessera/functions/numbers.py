"""Strict reading of numbers logged as text.

A value reads as a number when, after trimming ASCII white space, it is a
finite decimal: optional sign, digits, optional fraction, optional exponent.
Anything else (null, empty, ``n/a``, ``NaN``, ``Infinity``, ``1d``, hex, an
overflow to infinity) reads as null.  The forms work with ANSI mode on or off:
nothing here can raise on bad input.

Cost matters: these run on every log row.  :func:`read_number` evaluates one
regex and one cast and references its input once.  The overflow check needs
the parsed value twice, so it is a separate step, :func:`finite`, to apply
in a later projection where the parsed value is a plain column.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_CLASS

_WS = f"[{WHITESPACE_CLASS}]*"
# A decimal number with optional surrounding ASCII white space; group 1 is the number.
# \z, unlike $, does not match before a final line break.
DECIMAL_PATTERN = rf"^{_WS}([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?){_WS}\z"
INTEGER_PATTERN = rf"^{_WS}([+-]?[0-9]+){_WS}\z"
_MAX_DOUBLE = sys.float_info.max


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(text: Column | str) -> Column:
    """The text as a double, or null when it is not a decimal number.

    An overflowing exponent gives +/-infinity here; apply :func:`finite` to
    the resulting column to turn that into null.
    """
    return F.nullif(F.regexp_extract(_col(text), DECIMAL_PATTERN, 1), F.lit("")).try_cast("double")


def finite(value: Column | str) -> Column:
    """The value when it is finite, else null."""
    v = _col(value)
    return F.when(F.abs(v) <= F.lit(_MAX_DOUBLE), v)


def read_integer(text: Column | str) -> Column:
    """The trimmed text as a bigint when it is a plain integer (``08006`` is 8006)."""
    return F.nullif(F.regexp_extract(_col(text), INTEGER_PATTERN, 1), F.lit("")).try_cast("long")
