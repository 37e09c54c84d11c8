"""Removing strings of bytes that occur more than once in a collection.

Every window of text chooses one anchor, the short string in it with the
smallest hash, so equal windows choose equal anchors.  Passages, the text of all
windows that choose one anchor, can only repeat if their anchor does.  Those
that may are dealt by anchor, each different passage once with the number of its
copies, and a suffix array over their blocks of bytes brings equal strings
together.  Blocks are counted from the anchor, so equal windows are cut alike;
the few bytes of a window outside whole blocks are compared last.

Anchors with very many different passages would not fit one task.  Their windows
are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.suffix_sorting import suffix_array
from tessera.llm.text import as_bytes, row_key, run_hashes, window_minima
from tessera.sources.checkpoints import store

PASSAGES = 2048  # of each suffix array, on average
MANY = 16384  # different passages of one anchor
SPREAD = 64
PART = 1 << 18  # bytes of text that a task works on at a time


def parts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """First place and number of neighbouring items that have about ``PART`` bytes together."""
    begins = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PART, prepend=-1))
    return zip(begins.tolist(), np.diff(begins, append=len(sizes)).tolist(), strict=True)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``PART`` bytes in their column ``text``."""
    for batch in batches:
        for begin, count in parts(pa.compute.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)):
            yield batch.slice(begin, count)


def passages(text: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and its place in the passage, of all passages of a text.

    Long texts are read in stretches; a passage across their border counts as two.
    """
    stretches = []
    for begin in range(0, max(1, len(text) - window + 1), PART):
        starts, *others = _passages(text[begin : begin + PART + window - 1], window)
        stretches.append((starts + begin, *others))
    return tuple(map(np.concatenate, zip(*stretches, strict=True)))


def _passages(text: bytes, window: int) -> tuple[np.ndarray, ...]:
    size = max(1, window // 4)
    hashes = run_hashes(np.frombuffer(text, np.uint8), size)
    chosen = window_minima(hashes, window - size + 1)
    starts = np.flatnonzero(np.diff(chosen, prepend=-1))
    at = chosen[starts]
    return starts, np.diff(np.append(starts, len(chosen))), hashes[at].view(np.int64), at - starts


def _numbered(rows: np.ndarray) -> np.ndarray:
    """A number for each row of bytes, equal for equal rows only."""
    padded = np.zeros((len(rows), -(-max(1, rows.shape[1]) // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    numbers = np.zeros(len(rows), np.int64)
    for column in padded.view(np.uint64).T:
        numbers = pd.factorize(numbers * (len(rows) + 1) + pd.factorize(column)[0])[0]
    return numbers


def repeated_windows(texts: list[bytes], offsets: np.ndarray, windows: np.ndarray, times: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """``(passage, start)`` of every window that occurs at least twice, when passage ``k`` occurs ``times[k]`` times.

    ``offsets`` holds the places from which the blocks of each passage are counted.
    """
    block = max(1, min(16, window // 4))
    core = (window - block + 1) // block  # blocks that every window holds whole
    joined = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    first = offsets % block
    blocks = (lengths - first) // block
    owner = np.repeat(np.arange(len(texts)), blocks)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at = begins[owner] + first[owner] + number * block
    names = _numbered(joined[at[:, None] + np.arange(block)])

    # the blocks of each passage, closed by a 0
    places = np.arange(len(owner)) + owner
    symbols = np.zeros(len(owner) + len(texts), np.int64)
    symbols[places] = names + 1
    block_at = np.full(len(symbols), -1)
    block_at[places] = np.arange(len(owner))
    order = block_at[np.array(suffix_array(symbols.tolist()), np.int64)]
    order = order[order >= 0]
    order = order[number[order] + core <= blocks[owner[order]]]
    if not len(order):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # neighbours that agree in all blocks of a core belong to one interval
    padded = np.append(names, np.zeros(core, np.int64))
    agree = np.ones(len(order) - 1, bool)
    for step in range(core):
        agree &= padded[order[1:] + step] == padded[order[:-1] + step]
    interval = np.cumsum(np.append(0, ~agree))
    often = np.bincount(interval, times[owner[order]])[interval] > 1
    order, interval = order[often], interval[often]

    found = [np.empty((2, 0), np.int64)]
    for before in range(block):
        passage = owner[order]
        start = first[passage] + number[order] * block - before
        inside = (start >= 0) & (start < windows[passage])
        passage, start = passage[inside], start[inside]
        rest = np.append(np.arange(before), np.arange(before + core * block, window))
        equal = _numbered(np.column_stack([interval[inside].view(np.uint8).reshape(-1, 8), joined[(begins[passage] + start)[:, None] + rest]]))
        twice = np.bincount(equal, times[passage])[equal] > 1
        found.append(np.stack([passage[twice], start[twice]]))
    passage, start = np.concatenate(found, axis=1)
    return passage, start


def _ranges(passage: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, first and last start of each stretch of neighbouring windows."""
    order = np.lexsort([start, passage])
    passage, start = passage[order], start[order]
    opens = np.flatnonzero((np.diff(passage, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    return passage[opens], start[opens], start[np.append(opens[1:], len(start)) - 1] if len(opens) else start


def _without(text: bytes, low: np.ndarray, high: np.ndarray) -> tuple[bytes, int, int]:
    """What stays of a text without the stretches from ``low`` up to ``high``; how many bytes went, in how many spans."""
    order = np.argsort(low)
    begins, ends = low[order], np.maximum.accumulate(high[order])
    opens = np.flatnonzero(np.append(True, begins[1:] > ends[:-1]))
    begins, ends = begins[opens], ends[np.append(opens[1:], len(ends)) - 1]
    kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)], strict=True))
    return kept, len(text) - len(kept), len(opens)


def drop_repeated_strings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 400,
    finish: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, text)`` for every row of ``docs``.

    Each UTF-8 byte goes that lies in a string of ``window`` bytes which also
    starts anywhere else, in the same text or another one; strings are judged
    on the input.  ``n_spans`` counts the gaps.  ``text`` joins the bytes that
    stay, as binary, because characters may be cut; ``finish`` is applied to it
    before rows are shuffled.  Null counts as empty.  Repeated rows are copies
    of each other like any texts, rows without an id take part like all others,
    and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", row_key(F.col("id"), F.col("text")))
    long = rows.where(F.octet_length("text") >= window).select("key", "text")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            owners, found, digests = [], [], []
            for k, text in enumerate(as_bytes(batch.column(1))):
                found.append(passages(text, window))
                starts, counts = found[-1][:2]
                owners.append(np.full(len(starts), k))
                digests += [xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), (starts + counts + window - 1).tolist())]
            if found:
                starts, counts, anchors, places = (np.concatenate(c) for c in zip(*found, strict=True))
                columns = [starts.astype(np.int32), counts.astype(np.int32), places.astype(np.int32), anchors, np.array(digests, np.uint64).view(np.int64)]
                yield pa.record_batch([batch.column(0).take(pa.array(np.concatenate(owners))), *map(pa.array, columns)], ["key", "start", "windows", "place", "anchor", "digest"])

    named = long.mapInArrow(index, "key binary, start int, windows int, place int, anchor long, digest long")
    # SPREAD follows from the key and changes no group, but makes the joins shuffle both sides by the key alone,
    # which lets adaptive execution split a passage that very many texts have
    spread = F.pmod("anchor", F.lit(SPREAD)).alias("spread")
    several = named.groupBy("anchor", spread).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = store(named.join(several, "anchor"), "shared-passages")
    different = shared.groupBy("anchor", "digest", spread).agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "start")).alias("example"))
    different = store(different.drop("spread"), "different-passages")
    crowded = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY).select("anchor", F.lit(True).alias("crowded"))
    examples = (
        different.join(crowded, "anchor", "left")
        .join(shared.select("key", "start", "windows", "place", "anchor", "digest"), ["anchor", "digest"])
        .where(F.struct("key", "start") == F.col("example"))
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "windows", "place", "anchor", "digest", "times", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("examples"))
    )
    subjects = store(long.join(shared.select("key").distinct().join(examples, "key", "left"), "key").dropDuplicates(["key"]), "texts-with-shared-passages")

    kinds = "anchor long, digest long, times long, windows int, place int"
    buckets = 1 + different.count() // PASSAGES

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The passages themselves, each with what is known about it."""
        for batch in small_batches(batches):
            texts, listed = list(as_bytes(batch.column(0))), batch.column(1)
            owner = np.repeat(np.arange(len(texts)), pa.compute.list_value_length(listed).to_numpy())
            fields = dict(zip((f.name for f in listed.type.value_type), listed.flatten().flatten(), strict=True))
            starts, ends = fields["start"].to_numpy(), fields["start"].to_numpy() + fields["windows"].to_numpy() + window - 1
            for begin, count in parts(ends - starts):
                spans = zip(*(c[begin : begin + count].tolist() for c in (owner, starts, ends)), strict=True)
                found = pa.array([texts[k][start:end] for k, start, end in spans], pa.binary())
                known = (fields[n].slice(begin, count) for n in ("anchor", "digest", "times", "windows", "place"))
                yield pa.record_batch([*known, found], ["anchor", "digest", "times", "windows", "place", "passage"])

    def compared(bucket: pa.Table) -> pa.Table:
        windows, places, times = (bucket[n].to_numpy() for n in ("windows", "place", "times"))
        passage, start = repeated_windows(bucket["passage"].to_pylist(), places.astype(np.int64), windows, times, window)
        passage, low, high = _ranges(passage, start)
        return pa.table({"anchor": bucket["anchor"].take(passage), "digest": bucket["digest"].take(passage), "low": pa.array(low, pa.int32()), "high": pa.array(high, pa.int32())})

    def all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_out(batches):
            for k, text in enumerate(batch.column("passage").to_pylist()):
                count = batch.column("windows")[k].as_py()
                digests = pa.array([xxhash.xxh3_128_digest(text[s : s + window]) for s in range(count)], pa.binary())
                same = [pa.repeat(batch.column(n)[k], count) for n in ("anchor", "digest", "times")]
                yield pa.record_batch([*same, pa.array(np.arange(count), pa.int32()), digests], ["anchor", "digest", "times", "low", "name"])

    def holding(crowded: bool) -> DataFrame:
        return subjects.select("text", F.filter("examples", lambda e: e["crowded"] == crowded).alias("examples")).where(F.size("examples") > 0)

    sorted_out = holding(False).mapInArrow(cut_out, f"{kinds}, passage binary").groupBy(F.pmod("anchor", F.lit(buckets)))
    sorted_out = sorted_out.applyInArrow(compared, "anchor long, digest long, low int, high int")
    single = holding(True).mapInArrow(all_windows, "anchor long, digest long, times long, low int, name binary")
    twice = single.groupBy("name", F.pmod(F.xxhash64("name"), F.lit(SPREAD))).agg(F.sum("times").alias("n")).where("n > 1").select("name")
    counted = single.join(twice, "name").select("anchor", "digest", "low", F.col("low").alias("high"))
    repeats = (
        shared.select("key", "start", "anchor", "digest")
        .join(sorted_out.unionByName(counted), ["anchor", "digest"])
        .groupBy("key")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("repeats"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            cuts = []
            for k, text in enumerate(as_bytes(batch.column(1))):
                low, high = (batch.column(2)[k].values.field(n).to_numpy() for n in (0, 1))
                cuts.append(_without(text, low, high + window))
            texts, removed, spans = zip(*cuts, strict=True)
            yield pa.record_batch([batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(texts, pa.binary())], ["key", "n_removed", "n_spans", "text"])

    changed = subjects.select("key", "text").join(repeats, "key").mapInArrow(cut, "key binary, n_removed long, n_spans long, text binary")
    changed = changed.select("key", "n_removed", "n_spans", finish(F.col("text")).alias("cut"))
    whole = rows.select("key", "id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    whole = whole.select("key", "id", F.octet_length("text").cast("long").alias("n_bytes"), finish(F.col("text")).alias("whole"))
    return whole.join(changed, "key", "left").select(
        "id",
        "n_bytes",
        *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_removed", "n_spans")),
        F.when(F.col("n_removed").isNull(), F.col("whole")).otherwise(F.col("cut")).alias("text"),
    )
