"""Plan-shaping helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep later filters on ``columns`` from re-evaluating the expressions that computed them.

    Catalyst pushes a filter on computed columns below the projection that
    computes them and substitutes the expressions into the condition, so a
    costly parse (regexes, casts) would run once for the filter and again
    for the output.  Passing ``columns`` through a one-element ``inline``
    gives them new identities that filters are not pushed past.  All other
    columns pass beside the generator unchanged, so they are still pruned
    from the scan when unused.  Costs one small struct per row.
    """
    protected = list(columns)
    if not protected:
        return df
    others = [c for c in df.columns if c not in protected]
    out = df.select(*others, F.inline(F.array(F.struct(*[F.col(c) for c in protected]))))
    return out.select(*df.columns)
