"""Finding stretches of a text that repeat themselves, such as stuck generators and copied menus.

A run is a stretch of words in which every word equals the one a period
earlier.  Short periods are found by comparing the text with itself at each
distance.  Longer ones go by scale, each covering periods of ``low`` to twice
as many words: of the grams in every window, the one with the smallest hash is
selected.  Inside a run, windows one period apart select the same gram, so two
equal selected grams at a distance that fits the scale seed a run, which then
grows word by word.

Grams that repeat inside themselves are never selected, because there may be
any number of equal ones.  A run whose period holds nothing else is two touching
runs of the same smaller period, and is seeded from those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import as_bytes, run_hashes, window_minima

BLOCK_WORDS = 1 << 18
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _stretches(words: np.ndarray, lag: int, least: int) -> Iterator[tuple[int, int]]:
    """Maximal ranges of at least ``least`` places whose word also stands ``lag`` places later."""
    breaks = np.concatenate([[-1], np.flatnonzero(words[lag:] != words[:-lag]), [len(words) - lag]])
    long = np.flatnonzero(np.diff(breaks) > least)
    yield from zip((breaks[long] + 1).tolist(), breaks[long + 1].tolist(), strict=True)


def _agreeing(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The maximal range around place ``at`` whose words also stand ``lag`` places later."""
    end, size = at, 64
    while end + lag < len(words):
        here = words[end : end + size]
        there = words[end + lag : end + lag + size]
        differs = np.flatnonzero(here[: len(there)] != there)
        if len(differs):
            end += int(differs[0])
            break
        end, size = end + len(there), 2 * size
    start, size = at, 64
    while start > 0:
        low = max(0, start - size)
        differs = np.flatnonzero(words[low:start] != words[low + lag : start + lag])
        if len(differs):
            start = low + int(differs[-1]) + 1
            break
        start, size = low, 2 * size
    return start, end


def _touching(words: np.ndarray, runs: dict[tuple[int, int], int], low: int) -> Iterator[tuple[int, int]]:
    """``(lag, place)`` seeds of runs whose period lies inside one run of a much smaller period."""
    small = sorted((period, start, end) for (start, end), period in runs.items() if 8 * period <= low)
    for (period, start, end), (other, follow, _) in zip(small, small[1:]):
        if period == other and follow <= end:
            block = words[follow : follow + period]
            for at in range(end - period, max(start, end - 2 * period) - 1, -1):
                if (words[at : at + period] == block).all():
                    yield from ((follow - k, k) for k in range(at, max(start, follow - 2 * low + 1) - 1, -period) if follow - k >= low)
                    break


def _seeds(words: np.ndarray, runs: dict[tuple[int, int], int], low: int) -> np.ndarray:
    """Rows ``(lag, place)``: equal selected grams at a distance of ``low`` to less than ``2 * low`` words."""
    gram = low // 4
    hashes = run_hashes(words, gram)
    usable = np.ones(len(hashes) + 1, np.int64)
    for (start, end), period in runs.items():
        if 2 * period <= gram:
            usable[start : max(start, end - gram + 1)] = 0
    usable = usable[:-1].astype(bool)
    selected = np.unique(window_minima(np.where(usable, hashes, np.uint64(2**64 - 1)), 2 * gram))
    selected = selected[usable[selected]]
    order = np.argsort(hashes[selected], kind="stable")
    places, names = selected[order], hashes[selected][order]
    found = [np.empty((0, 2), np.int64)]
    for step in range(1, len(places)):
        near = (names[step:] == names[:-step]) & (places[step:] - places[:-step] < 2 * low)
        if not near.any():
            break
        lag = (places[step:] - places[:-step])[near]
        found.append(np.column_stack([lag, places[:-step][near]])[lag >= low])
    return np.concatenate(found)


def runs_of(words: np.ndarray, longest: int, min_length: int = 12) -> dict[tuple[int, int], int]:
    """Smallest period of every run ``(start, end)`` of at least two periods and ``min_length`` words.

    ``words`` holds a number for each word.  No run has more than ``longest``
    words, so texts may be joined by numbers that occur once.
    """
    runs: dict[tuple[int, int], int] = {}
    low = 4 * min_length
    for lag in range(1, min(low, longest // 2 + 1)):
        for start, end in _stretches(words, lag, max(lag, min_length - lag)):
            runs.setdefault((start, end + lag), lag)
    while 2 * low <= longest:
        seeds = np.concatenate([_seeds(words, runs, low), np.array([*_touching(words, runs, low)], np.int64).reshape(-1, 2)])
        seen = lag_before = -1
        for lag, at in np.unique(seeds, axis=0).tolist():
            if lag != lag_before or at >= seen:
                start, seen = _agreeing(words, at, lag)
                lag_before = lag
                if seen - start >= lag:
                    runs.setdefault((start, seen + lag), lag)
        low *= 2
    return runs


def _blocks(texts: list[list[bytes]]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Texts of similar length joined to one array of word numbers: their places in ``texts``, starts, numbers."""
    held: list[int] = []
    size = 0
    order = sorted(range(len(texts)), key=lambda k: len(texts[k]))
    for place, k in enumerate(order, 1):
        held.append(k)
        size += len(texts[k]) + 1
        if size >= BLOCK_WORDS or place == len(order):
            numbers: dict[bytes | int, int] = {}
            joined = [numbers.setdefault(w, len(numbers)) for k in held for w in (*texts[k], k)]
            yield held, np.cumsum([0, *(len(texts[k]) + 1 for k in held)]), np.array(joined, np.int64)
            held, size = [], 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """``(id, n_words, runs, text)`` for every row of ``docs``.

    ``runs`` lists, by start and then period, the stretches of at least two
    periods and ``min_length`` words that no neighbouring word continues, each
    with its smallest period.  ``text`` has each run cut down to its first
    period, joined by one space.  Words are separated by ASCII white space and
    compared exactly.  Null and empty texts have no words and no runs; repeated
    rows and rows without an id are treated like any other; other columns are
    ignored.  Each text is searched whole and by itself, so nothing is shuffled.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.split() for text in as_bytes(batch.column(1))]
            found: list[list[dict]] = [[] for _ in texts]
            kept = [b" ".join(words) for words in texts]
            for held, starts, numbers in _blocks(texts):
                runs = runs_of(numbers, len(texts[held[-1]]), min_length)
                repeated = np.zeros(len(numbers) + 1, np.int64)
                changed = set()
                for (start, end), period in sorted(runs.items(), key=lambda run: (run[0][0], run[1])):
                    k = int(np.searchsorted(starts, start, "right")) - 1
                    found[held[k]].append({"start": start - int(starts[k]), "length": end - start, "period": period})
                    repeated[start + period] += 1
                    repeated[end] -= 1
                    changed.add(k)
                stays = np.cumsum(repeated) == 0
                for k in changed:
                    words = texts[held[k]]
                    kept[held[k]] = b" ".join(w for w, s in zip(words, stays[starts[k] : starts[k] + len(words)].tolist(), strict=True) if s)
            columns = [pa.array(map(len, texts), pa.int64()), pa.array(found, runs_type), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.record_batch([batch.column(0), *columns], ["id", "n_words", "runs", "text"])

    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    return rows.mapInArrow(searched, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs {RUNS}, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document the number of its runs, its longest run and digests of all runs and of the collapsed text.

    Of equally long runs the first, then the one with the smallest period,
    counts as the longest; documents without a run have nulls there.
    """
    found = periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rank"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
