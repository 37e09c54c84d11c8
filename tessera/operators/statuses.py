"""Correcting stray navigational status codes.

Each vessel gets the sequence of statuses that explains its reports at the lowest
cost, where every contradicted report and every change of status costs something
(the Viterbi path of a hidden status).  A day's reports are first summed up by the
lowest cost between any status before it and any at its end.  Chaining these small
tables per vessel fixes the status at each border between days, and every day is
then solved on its own, so no vessel's whole track is ever in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import micros_to_timestamp

IMPOSSIBLE = 1 << 50


def _runs(statuses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values and lengths of the stretches of equal numbers."""
    starts = np.flatnonzero(np.diff(statuses, prepend=-1))
    return statuses[starts], np.diff(starts, append=len(statuses))


def _advance(costs: np.ndarray, status: int, length: int, mismatch: int, change: int) -> np.ndarray:
    """Lowest costs per status (last axis) after ``length`` reports of ``status``; 0 stands for none.

    Changing amid equal reports is never cheaper than changing before or after them.
    """
    costs = np.minimum(costs, costs.min(axis=-1, keepdims=True) + change)
    if status:
        costs += mismatch * length
        costs[..., status - 1] -= mismatch * length
    return costs


def day_costs(statuses: np.ndarray, n: int, mismatch: int, change: int) -> np.ndarray:
    """``n`` x ``n`` lowest costs of a day that is entered with one status and ends with another."""
    costs = np.where(np.eye(n, dtype=bool), 0, IMPOSSIBLE)
    for status, length in zip(*_runs(statuses), strict=True):
        costs = _advance(costs, status, length, mismatch, change)
    return costs


def border_statuses(days: list[np.ndarray]) -> list[int]:
    """The status before the first day and at the end of each, given the :func:`day_costs` of all days in order."""
    costs, origins = np.zeros(len(days[0]), np.int64), []
    for day in days:
        through = costs[:, None] + day
        origins.append(through.argmin(axis=0))
        costs = through.min(axis=0)
    borders = [int(costs.argmin())]
    for origin in reversed(origins):
        borders.append(int(origin[borders[-1]]))
    return borders[::-1]


def day_path(statuses: np.ndarray, n: int, entry: int, end: int, mismatch: int, change: int) -> np.ndarray:
    """The cheapest statuses (from 1) of a day's reports between two known borders."""
    values, lengths = _runs(statuses)
    costs, origins = np.where(np.arange(n) == entry, 0, IMPOSSIBLE), []
    for status, length in zip(values, lengths, strict=True):
        best = int(costs.argmin())
        origins.append(np.where(costs <= costs[best] + change, np.arange(n), best))
        costs = _advance(costs, status, length, mismatch, change)
    path = [end]
    for origin in reversed(origins[1:]):
        path.append(int(origin[path[-1]]))
    return np.repeat(np.array(path[::-1]) + 1, lengths)


def corrected_statuses(points: DataFrame, mismatch: int = 1, change: int = 3) -> DataFrame:
    """``(mmsi, event_time, status, corrected_status)`` for every track point.

    A vessel's corrected statuses are among those it reported and have the lowest
    total of ``mismatch`` for each report that differs from them and ``change`` for
    each change between consecutive points.  Missing statuses cost nothing and
    are filled in; a vessel that never reported one keeps null.
    """

    @F.pandas_udf("array<long>")
    def costs_of(statuses: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([day_costs(s, k, mismatch, change).ravel() for s, k in zip(statuses, n, strict=True)])

    @F.pandas_udf("array<int>")
    def borders_of(days: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([border_statuses([d.reshape(k, k) for d in own]) for own, k in zip(days, n, strict=True)])

    @F.pandas_udf("array<int>")
    def path_of(statuses: pd.Series, n: pd.Series, entry: pd.Series, end: pd.Series) -> pd.Series:
        return pd.Series([day_path(*day, mismatch, change) for day in zip(statuses, n, entry, end, strict=True)])

    known = points.groupBy("mmsi", "_day").agg(F.collect_set("status").alias("own")).groupBy("mmsi")
    known = known.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("own")))).alias("known"))
    days = points.groupBy("mmsi", "_day").agg(F.sort_array(F.collect_list(F.struct("_t", "status"))).alias("points")).join(known, "mmsi")
    number = F.transform("points", lambda p: F.coalesce(F.array_position("known", p["status"]), F.lit(0)).cast("int"))
    days = days.select("mmsi", "_day", "points", "known", F.size("known").alias("n"), number.alias("numbers"))

    summed = days.where("n > 0").select("mmsi", "_day", "n", costs_of("numbers", "n").alias("costs"))
    in_order = summed.groupBy("mmsi", "n").agg(F.sort_array(F.collect_list(F.struct("_day", "costs"))).alias("days"))
    borders = in_order.select("mmsi", "days._day", borders_of("days.costs", "n").alias("borders")).select(
        "mmsi", "borders", F.posexplode("_day").alias("k", "_day")
    )
    borders = borders.select("mmsi", "_day", F.get("borders", F.col("k")).alias("entry"), F.get("borders", F.col("k") + 1).alias("end"))

    solved = days.where("n > 0").join(borders, ["mmsi", "_day"]).withColumn("path", path_of("numbers", "n", "entry", "end"))
    corrected = F.transform("path", lambda k: F.element_at("known", k))
    silent = days.where("n = 0").select("mmsi", "points", F.transform("points", lambda p: p["status"]).alias("corrected"))
    rows = solved.select("mmsi", "points", corrected.alias("corrected")).unionByName(silent)
    return rows.select("mmsi", F.inline(F.arrays_zip("points", "corrected"))).select(
        "mmsi", micros_to_timestamp("points._t").alias("event_time"), "points.status", F.col("corrected").alias("corrected_status")
    )
