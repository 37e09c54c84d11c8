"""Finding benchmark items inside documents by greedy string tiling.

Runs of words shared by an item and a document seed the matches.  The longest
match that overlaps no earlier one is marked first, again and again; an item is
found where the marked tiles cover enough of its words, in whatever order the
document has them.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import as_bytes, run_hashes

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BARE = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))


def words_of(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z only), without ASCII punctuation."""
    return text.lower().translate(BARE).split()


def common_length(item: np.ndarray, doc: np.ndarray) -> int:
    """How many words both begin with."""
    done, step = 0, 16
    while True:
        n = min(step, len(item) - done, len(doc) - done)
        differs = item[done : done + n] != doc[done : done + n]
        if n == 0 or differs.any():
            return done + int(differs.argmax() if n else 0)
        done, step = done + n, 4 * step


def tiles(item: np.ndarray, doc: np.ndarray, starts: list[tuple[int, int]], shortest: int, least: float = 0) -> list[tuple[int, int, int]]:
    """Greedy tiling: longest non-overlapping common runs ``(item start, doc start, length)``.

    ``starts`` are places where runs of at least ``shortest`` words begin to agree by
    hash; each is checked word by word as the run is extended.  Nothing is marked if all
    runs together cover fewer than ``least`` words of the item.
    """
    runs, edges = [], np.zeros(len(item) + 1, np.int64)
    for i, j in starts:
        n = common_length(item[i:], doc[j:])
        if n >= shortest:
            runs.append((-n, i, j))
            edges[i] += 1
            edges[i + n] -= 1
    if np.count_nonzero(np.cumsum(edges)) < least:
        return []
    heapq.heapify(runs)
    item_free, doc_free, found = np.ones(len(item), bool), np.ones(len(doc), bool), []
    unmarked = len(item)
    while runs and unmarked >= shortest:
        n, i, j = heapq.heappop(runs)
        free = item_free[i : i - n] & doc_free[j : j - n]
        if free.all():
            item_free[i : i - n] = doc_free[j : j - n] = False
            found.append((i, j, -n))
            unmarked += n
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= shortest:
                heapq.heappush(runs, (a - b, i + a, j + a))
    return found


class BenchmarkIndex:
    """The items of one block of the benchmark, searchable by their runs of ``shortest`` words."""

    def __init__(self, items: list[tuple], shortest: int) -> None:
        self.ids, self.shortest = [k for k, _ in items], shortest
        self.numbers: dict[bytes, int] = {}
        self.items = [
            np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of((text or "").encode())], np.int64)
            for _, text in items
        ]
        # places of a run by the word before it: where that word agrees too, the common run began earlier
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for k, item in enumerate(self.items):
            before = [-1, *item.tolist()]
            for i, h in enumerate(run_hashes(item, shortest).tolist()):
                self.places.setdefault(h, {}).setdefault(before[i], []).append((k, i))
        self.hashes = np.array(sorted(self.places), np.uint64)

    def search(self, text: bytes, min_coverage: float) -> Iterator[tuple[object, float]]:
        """``(item id, coverage)`` of the items found in ``text``."""
        doc = np.fromiter(map(self.numbers.get, words_of(text), repeat(0)), np.int64)
        seen = np.cumsum(np.append(0, doc > 0))
        candidates = np.flatnonzero(seen[self.shortest :] - seen[: -self.shortest] == self.shortest)
        if not len(candidates) or not len(self.hashes):
            return
        hashes = run_hashes(doc, self.shortest)
        nearest = np.minimum(np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1)
        starts: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for j in candidates[self.hashes[nearest] == hashes[candidates]].tolist():
            before = doc[j - 1] if j else None
            for word, places in self.places[int(hashes[j])].items():
                if word != before:
                    for k, i in places:
                        starts[k].append((i, j))
        for k, pairs in sorted(starts.items()):
            item = self.items[k]
            covered = sum(n for _, _, n in tiles(item, doc, pairs, self.shortest, min_coverage * len(item))) / len(item)
            if covered >= min_coverage:
                yield self.ids[k], covered


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shortest: int = 5,
    min_coverage: float = 0.8,
    block_bytes: int = 1 << 25,
) -> DataFrame:
    """``(id, item_id, coverage)`` for each benchmark item found in a row of ``docs``.

    An item is found where tiles of at least ``shortest`` words cover
    ``min_coverage`` of its words; shorter items and null texts match nothing.
    The benchmark is broadcast in blocks of about ``block_bytes`` of text, and
    every document is searched against every block.  Repeated rows are all
    reported; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).dropna(subset=["text"])
    types = {c: rows.schema[c].dataType.simpleString() for c in ["id"]} | {"item_id": items.schema["item_id"].dataType.simpleString()}
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1

    def hits_of(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in part.collect()], shortest))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(k, *hit) for k, text in enumerate(as_bytes(batch.column(1))) for hit in index.value.search(text, min_coverage)]
                if found:
                    source, item_ids, covered = zip(*found, strict=True)
                    yield pa.record_batch([batch.column(0).take(pa.array(source)), pa.array(item_ids), pa.array(covered)], ["id", "item_id", "coverage"])

        return rows.mapInArrow(search, f"id {types['id']}, item_id {types['item_id']}, coverage double")

    hits = hits_of(0)
    for block in range(1, blocks):
        hits = hits.unionByName(hits_of(block))
    return hits
