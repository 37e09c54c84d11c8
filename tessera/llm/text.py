"""Reading text columns inside Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one at a time; null counts as empty.

    ``bytes.lower`` then changes A-Z only and ``bytes.split`` splits at the
    six ASCII white-space characters only, whatever the text's language.
    """
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


@F.arrow_udf(BinaryType())
def compressed(texts: pa.Array) -> pa.Array:
    """UTF-8 texts packed for a shuffle; null counts as empty."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array(map(pack, as_bytes(texts)), pa.binary())


def row_key(row_id: Column, text: Column) -> Column:
    """16 bytes that name a row by its id and text, and so stay the same however often and in what parts it is read."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.concat(F.lit("="), row_id.cast("string")), F.lit("")), F.lit("\n"), F.coalesce(text, F.lit("")))))


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The place of the smallest value, the first of equal ones, in each window of ``size`` values."""
    count = len(values) - size + 1
    if count <= 0:
        return np.empty(0, np.int64)
    padded = np.append(values, np.full(-len(values) % size, values.dtype.type(2**64 - 1))).reshape(-1, size)
    # a window is the end of one stretch of ``size`` values and the beginning of the next
    ahead = np.minimum.accumulate(padded, axis=1)
    new = np.concatenate([np.ones((len(padded), 1), bool), ahead[:, 1:] < ahead[:, :-1]], axis=1)
    places = np.arange(padded.size).reshape(-1, size)
    first_ahead = np.maximum.accumulate(np.where(new, places, 0), axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1]
    first_behind = np.minimum.accumulate(np.where(padded == behind, places, padded.size)[:, ::-1], axis=1)[:, ::-1].ravel()
    left, right = first_behind[:count], first_ahead[size - 1 : size - 1 + count]
    flat = padded.ravel()
    return np.where(flat[left] <= flat[right], left, right)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash, modulo 2 ** 64, of every run of ``length`` consecutive word numbers."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    words = words.astype(np.uint64)
    growing = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words) - 1, BASE, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(words * growing, dtype=np.uint64))
    shrinking = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words) - length, INVERSE, np.uint64)))
    hashes = (sums[length:] - sums[:-length]) * shrinking
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(BASE)  # the low bits of the sums are weak
    return hashes ^ hashes >> np.uint64(29)
