"""Removing passages that an earlier document has too.

Documents are factored against each other as in relative Lempel-Ziv parsing.
The index holds anchors: of the runs of words inside a window, the one with
the smallest hash.  Equal windows choose the same anchor wherever they stand,
so every earlier copy of a window is found although few positions are indexed.
A factor grows greedily while one anchor after the other continues in the same
earlier document, and all windows inside a factor are repeated.  Windows that
cross a factor's boundary are checked one by one against every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import as_bytes, row_key, run_hashes
from tessera.sources.checkpoints import store

PARTS = 64


def anchor_length(window: int) -> int:
    """Long enough that neighbouring anchors of repeated text always touch."""
    return window // 2 + 1


def word_numbers(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def chosen_anchors(numbers: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all anchor-length runs, and for each window the position of the run it chooses."""
    runs = run_hashes(numbers, anchor_length(window))
    if len(numbers) < window:
        return runs, np.empty(0, np.int64)
    choices = np.lib.stride_tricks.sliding_window_view(runs, window - anchor_length(window) + 1)
    return runs, choices.argmin(axis=1) + np.arange(len(choices))


def factors(at: np.ndarray, source: np.ndarray, source_at: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of each factor: anchors at ``at`` that continue in the same source, at the same distance."""
    length = anchor_length(window)
    if len(at):
        broken = (np.diff(at) > length) | (np.diff(source) != 0) | (np.diff(at) != np.diff(source_at))
        for group in np.split(np.arange(len(at)), np.flatnonzero(broken) + 1):
            start, end = int(at[group[0]]), int(at[group[-1]]) + length
            if end - start >= window:
                yield start, end


def _repeats(cell: pa.Scalar) -> tuple[np.ndarray, ...]:
    """Position, source row, source position and whether the source comes earlier, by position."""
    values = cell.values
    columns = [values.field(k).to_numpy(zero_copy_only=False) for k in range(4)]
    order = np.argsort(columns[0], kind="stable")
    return tuple(c[order] for c in columns)


def _covered(repeats: tuple[np.ndarray, ...], window: int) -> list[tuple[int, int]]:
    at, source, source_at, earlier = repeats
    return list(factors(at[earlier], source[earlier], source_at[earlier], window))


def drop_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    finish: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """``(id, n_words, n_removed, text)`` for every row of ``docs``.

    A word goes if it lies in a run of ``window`` words that also starts in a
    row with a smaller id; runs are judged on the input.  Words are separated
    by ASCII white space and ``text`` joins those that stay by one space.
    ``finish`` is applied to it before rows are shuffled: a digest, for
    instance, saves moving texts that nobody reads.  Null text counts as
    empty.  Rows with the same id do not affect each other, and rows without
    an id neither lose words nor cause losses.  Other columns are ignored.

    Runs of words are compared by 128 bits of hashes.
    """
    rows = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    known = rows.where("id is not null and text is not null")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places, anchors = [], [], []
            for k, text in enumerate(as_bytes(batch.column(2))):
                runs, chosen = chosen_anchors(word_numbers(text.split()), window)
                at = np.unique(chosen)
                owners.append(np.full(len(at), k))
                places.append(at)
                anchors.append(runs[at].view(np.int64))
            if owners:
                owner = pa.array(np.concatenate(owners))
                columns = [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(np.concatenate(places), pa.int32()), pa.array(np.concatenate(anchors))]
                yield pa.record_batch(columns, ["row", "id", "at", "anchor"])

    anchors = known.mapInArrow(index, f"row binary, id {id_type}, at int, anchor long")
    # PARTS follow from the key and change no group, but make the joins below shuffle both sides by the key
    # alone, which lets adaptive execution split a passage that very many documents have
    first = anchors.groupBy("anchor", F.pmod("anchor", F.lit(PARTS))).agg(F.min(F.struct("id", "row", "at")).alias("first"), F.max("id").alias("last_id"))
    shared = anchors.join(first.where("first.id < last_id").select("anchor", "first"), "anchor")
    repeats = shared.groupBy("row").agg(
        F.collect_list(F.struct("at", F.xxhash64("first.row").alias("source"), F.col("first.at").alias("source_at"), (F.col("first.id") < F.col("id")).alias("earlier"))).alias("repeats")
    )
    subjects = store(known.join(repeats, "row").dropDuplicates(["row"]), "repeated-passages")

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(as_bytes(batch.column(2))):
                numbers = word_numbers(text.split())
                _, chosen = chosen_anchors(numbers, window)
                repeats = _repeats(batch.column(3)[k])
                open_windows = np.isin(chosen, repeats[0])
                for start, end in _covered(repeats, window):
                    open_windows[start : end - window + 1] = False
                starts = np.flatnonzero(open_windows)
                hashes = [run_hashes(n, window)[starts].view(np.int64) for n in (numbers, numbers ^ numbers >> np.uint64(32))]
                owner = pa.array(np.full(len(starts), k))
                yield pa.record_batch([batch.column(0).take(owner), batch.column(1).take(owner), pa.array(starts, pa.int32()), *map(pa.array, hashes)], ["row", "id", "start", "run", "check"])

    windows = subjects.mapInArrow(boundaries, f"row binary, id {id_type}, start int, run long, check long")
    earliest = windows.groupBy("run", "check", F.pmod("run", F.lit(PARTS))).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").select("run", "check", "first_id")
    crossing = windows.join(earliest, ["run", "check"]).where("id > first_id").groupBy("row").agg(F.collect_list("start").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, texts = [], []
            for k, text in enumerate(as_bytes(batch.column(1))):
                words, change = text.split(), np.zeros(len(text.split()) + 1, np.int64)
                for start, end in _covered(_repeats(batch.column(2)[k]), window):
                    change[start] += 1
                    change[end] -= 1
                if batch.column(3)[k].is_valid:
                    starts = batch.column(3)[k].values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.subtract.at(change, starts + window, 1)
                stays = np.cumsum(change)[:-1] == 0
                removed.append(len(words) - int(stays.sum()))
                texts.append(b" ".join(w for w, s in zip(words, stays.tolist(), strict=True) if s).decode())
            yield pa.record_batch([batch.column(0), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["row", "n_removed", "text"])

    changed = (
        subjects.join(crossing, "row", "left")
        .select("row", "text", "repeats", "starts")
        .mapInArrow(cut, "row binary, n_removed long, text string")
        .select("row", "n_removed", finish(F.col("text")).alias("cut"))
    )
    joined = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x09-\\x0D ]+", " "))
    whole = rows.select("row", "id", joined.alias("text")).select(
        "row", "id", F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", " "))).cast("long").alias("n_words"), finish(F.col("text")).alias("whole")
    )
    return whole.join(changed, "row", "left").select(
        "id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.when(F.col("n_removed").isNull(), F.col("whole")).otherwise(F.col("cut")).alias("text")
    )
