"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

Exact pairs within a small Hamming distance come from vantage-point trees.  A
shallow tree fitted on a bounded sample deals the distinct fingerprints to
shards; one that lies outside a boundary, but within reach of it, is also
dealt to the inner side, where it meets all it could be close to there.  Inside a shard, a second tree prunes by the same triangle
bounds.  A shard returns links to one member per group, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import as_bytes
from tessera.operators.components import connected_components
from tessera.sources.checkpoints import materialize

HASH_SEED = 42
BLOCK = 1 << 16
SHARD_ROWS = 16384
SAMPLE_ROWS = 1 << 16
LEAF_ROWS = 64
PAIRS_HELD = 1 << 21


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles: a bit is 1 if set in over half of their hashes.

    Texts with fewer words than a shingle count as one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    total = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        bits = np.unpackbits(hashes[start : start + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(text, shingle) for text in as_bytes(texts)], np.uint64)
        return pa.array(values.view(np.int64))

    return of_texts


def _split(points: np.ndarray) -> tuple[np.uint64, int, np.ndarray]:
    """A vantage point, a radius and which of the distinct ``points`` lie within it; neither side is empty."""
    vantage = points[0]
    distance = np.bitwise_count(points ^ vantage)
    radius = min(int(np.median(distance)), int(distance.max()) - 1)
    return vantage, radius, distance <= radius


def grow(points: np.ndarray, depth: int) -> tuple | None:
    """Vantage-point tree ``(vantage, radius, inner, outer)`` of at most ``depth`` levels; None is a leaf."""
    if depth == 0 or len(points) < 2:
        return None
    vantage, radius, inner = _split(points)
    return vantage, radius, grow(points[inner], depth - 1), grow(points[~inner], depth - 1)


def deal(tree: tuple | None, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(shard, points)`` for each leaf; any two points within ``reach`` of each other share a shard."""
    todo = [(tree, 1, points)]
    while todo:
        node, shard, here = todo.pop()
        if node is None or not len(here):
            if len(here):
                yield shard, here
            continue
        vantage, radius, inner, outer = node
        distance = np.bitwise_count(here ^ vantage).astype(np.int64)
        todo.append((inner, 2 * shard, here[distance <= radius + reach]))
        todo.append((outer, 2 * shard + 1, here[distance > radius]))


def _grouped(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that links ``a[i]``-``b[i]`` connect it to."""
    low = np.arange(size)
    while (low[a] != low[b]).any():
        smaller = np.minimum(low[a], low[b])
        for end in (low[a], low[b], a, b):
            np.minimum.at(low, end, smaller)
        while (low != low[low]).any():
            low = low[low]
    return low


def near_links(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all ``points`` within ``reach`` bits of each other, at most one per point."""
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]

    def contract() -> tuple[np.ndarray, np.ndarray]:
        low = _grouped(len(points), np.concatenate(left), np.concatenate(right))
        linked = np.flatnonzero(low != np.arange(len(points)))
        return linked, low[linked]

    todo, held = [(np.arange(len(points)), np.arange(len(points)))], 0
    while todo:
        homes, visitors = todo.pop()
        if len(homes) > LEAF_ROWS:
            vantage, radius, inner = _split(points[homes])
            distance = np.bitwise_count(points[visitors] ^ vantage).astype(np.int64)
            todo.append((homes[inner], visitors[distance <= radius + reach]))
            todo.append((homes[~inner], visitors[distance > radius - reach]))
            continue
        for start in range(0, len(visitors), BLOCK):
            block = visitors[start : start + BLOCK]
            i, j = np.nonzero(np.bitwise_count(points[block][:, None] ^ points[homes]) <= reach)
            apart = block[i] != homes[j]
            left.append(block[i[apart]])
            right.append(homes[j[apart]])
            held += int(apart.sum())
            if held > PAIRS_HELD:
                a, b = contract()
                left, right, held = [a], [b], 0
    return contract()


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(src, dst)`` that connect all values of ``fingerprint`` differing in at most ``max_bits`` bits.

    ``distinct`` holds each fingerprint once.  The links are not all pairs,
    but join the same fingerprints into the same groups.
    """
    spark = distinct.sparkSession
    total = distinct.count()
    depth = max(0, int(np.ceil(np.log2(max(1, total) / SHARD_ROWS))))
    # about SAMPLE_ROWS fingerprints, however many there are
    sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(total // SAMPLE_ROWS + 1)) == 0
    sample = [r[0] for r in distinct.where(sampled).select("fingerprint").collect()] if depth else []
    tree = spark.sparkContext.broadcast(grow(np.array(sample, np.int64).view(np.uint64), depth))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            if len(values):
                shards, points = zip(*deal(tree.value, values, max_bits), strict=True)
                numbers = np.repeat(np.array(shards, np.int64), [len(p) for p in points])
                yield pa.record_batch([pa.array(numbers), pa.array(np.concatenate(points).view(np.int64))], ["shard", "fingerprint"])

    def linked(shard: pa.Table) -> pa.Table:
        points = shard["fingerprint"].to_numpy().view(np.uint64)
        a, b = near_links(points, max_bits)
        return pa.table({"src": points[a].view(np.int64), "dst": points[b].view(np.int64)})

    return (
        distinct.select("fingerprint")
        .mapInArrow(dealt, "shard long, fingerprint long")
        .groupBy("shard")
        .applyInArrow(linked, "src long, dst long")
    )


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links.  Null text
    counts as empty, and texts without words share fingerprint 0.  Rows
    without an id take part, but name a group only if no member has an id.
    Repeated rows are all returned; other columns are ignored.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"), _fingerprints(shingle)(text_col).alias("fingerprint")))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    groups = connected_components(near_fingerprints(distinct, max_bits))
    known = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = known.join(names, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
