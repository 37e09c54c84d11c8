"""Ordered-sequence helpers that never sort a whole key in one task.

Track and log queries need, per key (a vessel, a station), each row's
predecessor in time order, or the start of the run a row belongs to.  A
window over ``partitionBy(key)`` would hand one task every row of a busy key
(one vessel may send a tenth of the log).  Instead rows are windowed within
``(key, bucket)`` where a bucket is a fixed slice of the ordering column,
and the bucket boundaries are stitched with a small per-bucket summary
table: one row per non-empty (key, bucket), sorted per key.  Results are
exact.

The bucket is a column of the input.  Where the input is already partitioned
by key and bucket, rows and summary both read that one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_of(order_col: str, bucket_size: int) -> Column:
    """Number of the slice of ``bucket_size`` order values that a row lies in."""
    return F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    carry: Sequence[str],
    bucket: str,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for ``order_col`` and every ``carry`` column: the values of the previous row.

    Rows are ordered by ``order_col`` within each key (ties must not occur).
    The first row of a key gets nulls.  ``bucket`` names a column that never
    falls while ``order_col`` grows.
    """
    keys = list(keys)
    cols = [order_col, *[c for c in carry if c != order_col]]
    inner = Window.partitionBy(*keys, bucket).orderBy(order_col)
    rows = df.withColumns({f"{prefix}{c}": F.lag(c).over(inner) for c in cols}).withColumn(
        "_first_in_bucket", F.row_number().over(inner) == 1
    )
    # Last row of every non-empty bucket, then the last row of the bucket before it.
    tails = [F.max(order_col).alias(f"_t_{order_col}")] + [F.max_by(c, order_col).alias(f"_t_{c}") for c in cols[1:]]
    last = df.groupBy(*keys, bucket).agg(*tails).select(
        *keys, bucket, F.struct(*[F.col(f"_t_{c}").alias(c) for c in cols]).alias("_last")
    )
    per_key = Window.partitionBy(*keys).orderBy(bucket)
    last = last.select(*keys, bucket, F.lag("_last").over(per_key).alias("_before"))
    stitched = rows.join(last, [*keys, bucket], "left")
    out = stitched.withColumns(
        {
            f"{prefix}{c}": F.when(F.col("_first_in_bucket"), F.col("_before")[c]).otherwise(F.col(f"{prefix}{c}"))
            for c in cols
        }
    )
    return out.drop("_first_in_bucket", "_before")


def running_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    bucket: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over all rows with a smaller ``order_col`` (of the whole table, or with equal ``keys``).

    The column ``bucket`` cuts the global order into slices; the prefix
    maximum over earlier ones comes from a summary of one row per bucket, so
    no task ever holds more than one bucket of rows.
    """
    inner = Window.partitionBy(*keys, bucket).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_in_bucket", F.max(value_col).over(inner))
    totals = df.groupBy(*keys, bucket).agg(F.max(value_col).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, bucket, F.max("_bucket_max").over(earlier).alias("_earlier"))
    out = rows.join(totals, [*keys, bucket], "left").withColumn(
        out_col, F.greatest(F.col("_in_bucket"), F.col("_earlier"))
    )
    return out.drop("_in_bucket", "_earlier")


def segments(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    carry: Sequence[str],
    starts,
    bucket: str,
    prefix: str = "prev_",
) -> DataFrame:
    """Previous row and segment start in one pass.

    Adds ``prev_<c>`` for ``order_col`` and every ``carry`` column, ``_start``
    (the row's own ``order_col`` value when it starts a segment, else null)
    and ``_segment`` (the ``order_col`` value of the latest segment start at
    or before the row).  ``starts(prev, cur)`` gets two functions mapping a
    column name to the previous row's and the current row's value (previous
    values are null for a key's first row) and returns whether the current
    row starts a segment; it may use only ``order_col`` and ``carry``.

    Rows are windowed within (key, bucket); one summary row per non-empty
    bucket carries the bucket's first and last rows and its latest inner
    start, so the bucket boundary is resolved with a single join.
    """
    keys = list(keys)
    cols = [order_col, *[c for c in carry if c != order_col]]
    inner = Window.partitionBy(*keys, bucket).orderBy(order_col)
    rows = df.withColumns({f"{prefix}{c}": F.lag(c).over(inner) for c in cols}).withColumn(
        "_first", F.row_number().over(inner) == 1
    )
    inner_start = F.when(
        ~F.col("_first") & starts(lambda c: F.col(f"{prefix}{c}"), lambda c: F.col(c)), F.col(order_col)
    )
    rows = rows.withColumn("_start_in", inner_start).withColumn(
        "_run_in", F.max("_start_in").over(inner.rowsBetween(Window.unboundedPreceding, 0))
    )
    # Per-column min_by/max_by keep the aggregate hash-based for numeric columns.
    ends = [F.min(order_col).alias(f"_h_{order_col}"), F.max(order_col).alias(f"_t_{order_col}")]
    for c in cols[1:]:
        ends += [F.min_by(c, order_col).alias(f"_h_{c}"), F.max_by(c, order_col).alias(f"_t_{c}")]
    summary = rows.groupBy(*keys, bucket).agg(*ends, F.max("_start_in").alias("_max_in")).select(
        *keys,
        bucket,
        F.struct(*[F.col(f"_h_{c}").alias(c) for c in cols]).alias("_head"),
        F.struct(*[F.col(f"_t_{c}").alias(c) for c in cols]).alias("_tail"),
        "_max_in",
    )
    per_key = Window.partitionBy(*keys).orderBy(bucket)
    summary = summary.withColumn("_before", F.lag("_tail").over(per_key))
    head_start = F.when(
        starts(lambda c: F.col("_before")[c], lambda c: F.col("_head")[c]), F.col("_head")[order_col]
    )
    summary = summary.withColumn("_head_start", head_start).withColumn(
        "_bucket_max", F.greatest(F.col("_head_start"), F.col("_max_in"))
    )
    summary = summary.withColumn(
        "_carried", F.max("_bucket_max").over(per_key.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*keys, bucket, "_before", "_head_start", "_carried")
    out = rows.join(summary, [*keys, bucket], "left")
    out = out.withColumns(
        {
            **{
                f"{prefix}{c}": F.when(F.col("_first"), F.col("_before")[c]).otherwise(F.col(f"{prefix}{c}"))
                for c in cols
            },
            "_start": F.when(F.col("_first"), F.col("_head_start")).otherwise(F.col("_start_in")),
            "_segment": F.greatest(F.col("_head_start"), F.col("_run_in"), F.col("_carried")),
        }
    )
    return out.drop("_first", "_start_in", "_run_in", "_before", "_head_start", "_carried")
