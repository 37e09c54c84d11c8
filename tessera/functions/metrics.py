"""Set-size arithmetic for the Jaccard index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def union_size(n_left: Column, n_right: Column, n_both: Column) -> Column:
    """|A or B| by inclusion-exclusion, from |A|, |B| and |A and B|."""
    return n_left + n_right - n_both


def jaccard(n_both: Column, n_union: Column) -> Column:
    """``n_both / n_union`` as a double, or 0.0 when the union is 0.

    With row counts instead of sets the union can be 0 or negative; the
    guard only covers 0, so negative ratios pass through unchanged.
    """
    return F.when(n_union == 0, F.lit(0.0)).otherwise(n_both.cast("double") / n_union.cast("double"))
