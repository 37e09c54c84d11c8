"""Column helpers: text fields, strict number reading, dates, geometry, formats."""

from tessera.functions.text import ascii_fields, trim_ascii, WHITESPACE_CLASS
from tessera.functions.numbers import read_number, read_integer
from tessera.functions.time import (
    date_prefix,
    day_of_month,
    event_time_micros,
    micros_to_timestamp,
    micros_to_date,
    truncate_micros,
)
from tessera.functions.metrics import jaccard, union_size

__all__ = [
    "ascii_fields",
    "trim_ascii",
    "WHITESPACE_CLASS",
    "read_number",
    "read_integer",
    "date_prefix",
    "day_of_month",
    "event_time_micros",
    "micros_to_timestamp",
    "micros_to_date",
    "truncate_micros",
    "jaccard",
    "union_size",
]
