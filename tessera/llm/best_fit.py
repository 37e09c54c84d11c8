"""Packing documents into sequences as they stream by, with a bounded number of open ones.

Each piece goes to the open sequence that it fills best.  Open sequences are
kept by free space in a bitset, so the tightest fit is the lowest set bit at or
above the piece's length.  When too many are open, the fullest closes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder, pieces

PARTITION_BITS = 33


class OpenSequences:
    """Open sequences by free space; ``place`` returns where a piece of some length goes."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.free_sizes, self.by_free = 0, [[] for _ in range(capacity + 1)]
        self.open = self.started = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_sizes ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """``(sequence, offset)`` for a piece of ``length`` tokens, 1 to capacity."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.started
            self.started += 1
        if free > length:
            if self.open == self.most_open:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            self.by_free[free - length].append(sequence)
            self.free_sizes |= 1 << free - length
            self.open += 1
        return sequence, self.capacity - free


SCHEMA = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    vocabulary: dict[bytes, int],
    special: dict[str, int] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    most_open: int = 1024,
) -> DataFrame:
    """One row per piece: ``(id, piece, start, length, ids_crc32, sequence_id, offset)``.

    A document is its token ids and one closing id; null text counts as
    empty.  Only documents longer than ``capacity`` are cut.  Pieces lie in
    their sequence without gaps from offset 0.  Each input partition fills its
    own sequences, numbered by partition, so a lost task is redone alone.
    Repeated rows and null ids are packed like any other; other columns are
    ignored.
    """
    id_type = docs.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()
    ranks = docs.sparkSession.sparkContext.broadcast((vocabulary, special))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, open_sequences = encoder(*ranks.value), OpenSequences(capacity, most_open)
        base = TaskContext.get().partitionId() << PARTITION_BITS
        for batch in batches:
            source, rows = [], []
            for k, text in enumerate(batch.column(1)):
                for piece, (start, ids) in enumerate(pieces(encode(text.as_py()), capacity)):
                    sequence, offset = open_sequences.place(len(ids))
                    source.append(k)
                    rows.append((piece, start, len(ids), zlib.crc32(ids), base + sequence, offset))
            types = [pa.int32()] + [pa.int64()] * 5
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            names = ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.record_batch([batch.column(0).take(pa.array(source, pa.int64())), *columns], names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, f"id {id_type}, {SCHEMA}")
