"""Dates and event times parsed from logged timestamp text.

All arithmetic is done on epoch microseconds, so results do not depend on the
session time zone: the same log gives the same days, hours and UTC dates on
any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_START = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Event time text: "YYYY-MM-DD HH:MM:SS" in UTC, or "YYYY-MM-DDTHH:MM:SS+HH:MM"
# with an offset; both with optional fractional seconds.
_EVENT_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
    r"|T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?[+-][0-9]{2}:[0-9]{2})\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_prefix(timestamp_text: Column | str) -> Column:
    """The calendar date written as ``YYYY-MM-DD`` at the start of the text.

    Time and offset are ignored; null when the start is not a valid date
    (null, empty, ``0000-00-00``, ``2024-02-30``).
    """
    t = _col(timestamp_text)
    return F.when(t.rlike(_DATE_START), t.substr(1, 10).try_cast("date"))


def day_of_month(timestamp_text: Column | str) -> Column:
    """Day of month (1-31) of :func:`date_prefix`; months are not told apart."""
    return F.dayofmonth(date_prefix(timestamp_text))


def event_time_micros(timestamp_text: Column | str) -> Column:
    """UTC epoch microseconds of a logged report time, or null when invalid.

    Offsets are subtracted, so ``2024-05-14T03:24:12+03:00`` is
    ``2024-05-14 00:24:12`` UTC.  Fractional seconds below a microsecond are
    truncated.  One regex checks the shape; the parts are then cut at fixed
    positions, so the cost per row is one match and one date parse.
    """
    t = _col(timestamp_text)
    n = F.length(t)
    two = F.lit(2)
    offset_form = t.substr(11, 1) == F.lit("T")
    day = F.unix_date(t.substr(1, 10).try_cast("date")).cast("long")
    hour = t.substr(12, 2).try_cast("int")
    minute = t.substr(15, 2).try_cast("int")
    second = t.substr(F.lit(18), F.when(offset_form, n - 23).otherwise(n - 17)).try_cast("decimal(20,9)")
    off_hour = t.substr(n - 4, two).try_cast("int")
    off_minute = t.substr(n - 1, two).try_cast("int")
    off_sign = F.when(t.substr(n - 5, F.lit(1)) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(offset_form, off_sign * (off_hour * 60 + off_minute)).otherwise(F.lit(0))
    valid = (
        t.rlike(_EVENT_TIME)
        & (hour <= 23)
        & (minute <= 59)
        & (second < 60)
        & (~offset_form | ((off_hour <= 18) & (off_minute <= 59)))
    )
    micros = (
        day * F.lit(MICROS_PER_DAY)
        + hour.cast("long") * F.lit(MICROS_PER_HOUR)
        + minute.cast("long") * F.lit(MICROS_PER_MINUTE)
        + (second * F.lit(MICROS_PER_SECOND)).cast("long")
        - offset.cast("long") * F.lit(MICROS_PER_MINUTE)
    )
    return F.when(valid, micros)


def micros_to_timestamp(micros: Column | str) -> Column:
    """Epoch microseconds as a ``timestamp`` (an instant, shown in the session zone)."""
    return F.timestamp_micros(_col(micros))


def micros_to_date(micros: Column | str) -> Column:
    """UTC calendar date of epoch microseconds."""
    return F.date_from_unix_date(F.floor(_col(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_micros(micros: Column | str, unit_micros: int) -> Column:
    """Epoch microseconds truncated down to a whole unit (minute, hour, ...) in UTC."""
    m = _col(micros)
    return F.floor(m / F.lit(unit_micros)).cast("long") * F.lit(unit_micros)
