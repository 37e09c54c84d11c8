"""Writing documents as packed matrices of token ids.

Blocks of documents are packed together: longest piece first, each into the
sequence that it fills best, found with a segment tree over free space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.best_fit import PARTITION_BITS
from tessera.llm.tokens import END_ID, encoder, pieces


class FreeSpace:
    """Sequences by free space, in a segment tree whose nodes count the sequences below them."""

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.width)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, free: int, change: int) -> None:
        node = free + self.width
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, free: int, sequence: int) -> None:
        self.sequences[free].append(sequence)
        self._add(free, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take ``(free space, sequence)`` with the least space of at least ``length``."""
        node = length + self.width
        while not self.count[node]:
            while node & 1:  # a right child: what lies further right is beside an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.width
        self._add(free, -1)
        return free, self.sequences[free].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of the pieces in each sequence."""
    space, packed = FreeSpace(capacity), []
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        found = space.tightest(lengths[k])
        if found:
            free, sequence = found
            packed[sequence].append(k)
        else:
            free, sequence = capacity, len(packed)
            packed.append([k])
        if free > lengths[k]:
            space.put(free - lengths[k], sequence)
    return packed


def packed_matrices(
    docs: DataFrame,
    vocabulary: dict[bytes, int],
    special: dict[str, int] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """One row per sequence: a row of the id matrix and what is needed to train on it.

    ``ids`` always has ``capacity`` entries, filled up with the closing id
    after ``n_tokens``.  ``cumulative_lengths`` starts with 0 and names where
    each piece ends; ``positions`` restart at 0 with each piece (and for the
    filling).  ``doc_ids`` and ``starts`` say whose tokens a piece holds and
    how many of the document's tokens come before it, so documents can be put
    together again.  Only documents longer than ``capacity`` are cut.  Null
    text counts as empty, rows without an id and repeated rows are packed like
    any other, and other columns are ignored.  A task packs about
    ``block_tokens`` at a time, which bounds its memory.
    """
    id_type = docs.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()
    ranks = docs.sparkSession.sparkContext.broadcast((vocabulary, special))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = encoder(*ranks.value), TaskContext.get().partitionId() << PARTITION_BITS
        waiting: list[tuple] = []

        def written(id_kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for members in best_fit_decreasing([len(ids) for _, _, ids in waiting], capacity):
                parts = [waiting[k] for k in members]
                lengths = [len(ids) for _, _, ids in parts]
                filling = capacity - sum(lengths)
                ids = np.concatenate([*(ids for _, _, ids in parts), np.full(filling, END_ID, "<u4")]).astype(np.int32)
                positions = np.concatenate([np.arange(n, dtype=np.int32) for n in [*lengths, filling]])
                cumulative = np.cumsum([0, *lengths]).astype(np.int32)
                rows.append((sequence, sum(lengths), ids, cumulative, positions, [p[0] for p in parts], [p[1] for p in parts]))
                sequence += 1
            waiting.clear()
            ints, types = pa.list_(pa.int32()), [pa.int64(), pa.int32()]
            for start in range(0, len(rows), 256):
                columns = zip(zip(*rows[start : start + 256]), [*types, ints, ints, ints, pa.list_(id_kind), pa.list_(pa.int64())])
                yield pa.record_batch([pa.array(c, t) for c, t in columns], [c.split()[0] for c in schema.split(", ")])

        tokens = 0
        for batch in batches:
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for start, ids in pieces(encode(text.as_py()), capacity):
                    waiting.append((owner, start, ids))
                    tokens += len(ids)
                if tokens >= block_tokens:
                    yield from written(batch.column(0).type)
                    tokens = 0
        if waiting:
            yield from written(batch.column(0).type)

    schema = (
        "sequence_id long, n_tokens int, ids array<int>, cumulative_lengths array<int>, positions array<int>, "
        f"doc_ids array<{id_type}>, starts array<bigint>"
    )
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)
