"""Which tokens of two tokenizers stand for the same text.

Both cut the same bytes, a space and the text, into tokens.  An as-of merge
finds for every token the other side's token that covers its first byte; both
directions together give all overlaps.  Where both sides have a token starting
at the same byte, the tokens before it end together, so the text falls into
groups that neither tokenizer cuts across.

For statistics over a corpus, the token pairs of every document are stored once
and counted.  Counts of the commonest pairs are broadcast, their number being
bounded; those of all others are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import as_bytes
from tessera.llm.tokens import byte_level_encoding
from tessera.sources.checkpoints import store

BLOCK_BYTES = 1 << 20
LARGE_GROUP = 1 << 10
SIDE = 32  # a pair is the first tokenizer's id above this many bits, then the second's
SPACE = "▁"


@dataclass(frozen=True)
class Tokenizer:
    """``encode`` gives the ids of each text, ``names`` the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    names: list[bytes]


@lru_cache(maxsize=2)
def _byte_level(ranks: tuple) -> Tokenizer:
    encode = byte_level_encoding(ranks).encode_ordinary
    names = [b""] * (1 + max(i for _, i in ranks))
    for name, i in ranks:
        names[i] = name
    return Tokenizer(lambda texts: [encode(" " + text) for text in texts], names)


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Tokenizer:
    """A sentencepiece model, which puts the space before a text by itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [
        bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(SPACE, " ").encode()
        for i, name in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
    ]
    return Tokenizer(lambda texts: pieces.encode(texts, num_threads=1), names)


@dataclass(frozen=True)
class Side:
    """The tokens that one tokenizer makes of a block of texts, in order."""

    ids: np.ndarray
    text: np.ndarray
    start: np.ndarray
    group: np.ndarray | None = None


def _side(ids: list[list[int]], starts: np.ndarray, lengths: np.ndarray) -> Side:
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    joined = np.fromiter((i for some in ids for i in some), np.int64, int(counts.sum()))
    size = lengths[joined]
    ends = np.cumsum(size)
    text = np.repeat(np.arange(len(ids)), counts)
    before = np.append(0, ends)[np.cumsum(counts) - counts]  # bytes of earlier texts
    return Side(joined, text, ends - size - before[text] + starts[text])


def _covering(tokens: Side, others: Side) -> np.ndarray:
    """For each token, the place among ``others`` of the one that covers its first byte."""
    left = pd.DataFrame({"start": tokens.start, "text": tokens.text})
    right = pd.DataFrame({"start": others.start, "text": others.text, "place": np.arange(len(others.start))})
    return pd.merge_asof(left, right, on="start", by="text")["place"].to_numpy(np.int64)


def align(texts: list[str], first: Tokenizer, second: Tokenizer) -> tuple[Side, Side, np.ndarray]:
    """Tokens of both sides with their groups, and the overlaps as rows ``(place on the first side, on the second)``.

    Texts that a tokenizer changes, so that its tokens do not add up to a
    space and the text, have no tokens.
    """
    found = []
    for some in zip(texts, first.encode(texts), second.encode(texts), strict=True):
        whole = b" " + some[0].encode()
        same = some[0] and all(b"".join(map(t.names.__getitem__, ids)) == whole for t, ids in zip((first, second), some[1:], strict=True))
        found.append((some[1], some[2], len(whole)) if same else ([], [], 0))
    ids, other_ids, sizes = zip(*found, strict=True) if found else ((), (), ())
    starts = np.cumsum([0, *sizes])[:-1]
    a, b = (_side(i, starts, np.fromiter(map(len, t.names), np.int64, len(t.names))) for i, t in ((ids, first), (other_ids, second)))
    over, under = _covering(a, b), _covering(b, a)
    # a token opens a group if the other side's token at its first byte starts there too
    a, b = (Side(x.ids, x.text, x.start, np.cumsum(y.start[at] == x.start) - 1) for x, y, at in ((a, b, over), (b, a, under)))
    later = b.start[over] != a.start  # tokens that start together are found from both sides
    overlaps = np.concatenate([np.column_stack([np.arange(len(under)), under])[:, ::-1], np.column_stack([np.arange(len(over)), over])[later]])
    return a, b, overlaps


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Null as empty; blocks of texts with the place of the first."""
    held: list[str] = []
    size = 0
    for place, text in enumerate(as_bytes(texts), 1):
        held.append(text.decode())
        size += len(text)
        if size > BLOCK_BYTES or place == len(texts):
            yield place - len(held), held
            held, size = [], 0


def aligned_tokens(docs: DataFrame, ranks: dict[bytes, int], model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, first, second, overlaps)`` for every row of ``docs``.

    ``first`` and ``second`` list the tokens by the byte-level vocabulary
    ``ranks`` and by the sentencepiece ``model``, each with its ``id``, the
    byte where it ``start``s in a space and the text, and the ``group`` it
    shares with the other side.  ``overlaps`` pairs places in both lists.
    Null and empty texts, and those that a tokenizer changes, have no tokens.
    Repeated rows and rows without an id are treated like any other; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pair = pa.struct([("first", pa.int32()), ("second", pa.int32())])
    token = pa.struct([("id", pa.int32()), ("start", pa.int64()), ("group", pa.int32())])

    def listed(columns: list[np.ndarray], text: np.ndarray, size: int, kind: pa.StructType) -> pa.Array:
        values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))
        return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(size + 1)).astype(np.int32), values)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _byte_level(tuple(ranks.items())), _pieces(model)
        for batch in batches:
            for place, texts in _blocks(batch.column(1)):
                a, b, overlaps = align(texts, first, second)
                overlaps = overlaps[np.lexsort(overlaps.T[::-1])]
                columns = []
                for side in (a, b):
                    opens = np.searchsorted(side.text, side.text)
                    columns.append(listed([side.ids, side.start - side.start[opens], side.group - side.group[opens]], side.text, len(texts), token))
                owner = a.text[overlaps[:, 0]]
                firsts = [np.searchsorted(side.text, owner) for side in (a, b)]
                columns.append(listed([overlaps[:, k] - firsts[k] for k in (0, 1)], owner, len(texts), pair))
                yield pa.record_batch([batch.column(0).slice(place, len(texts)), *columns], ["id", "first", "second", "overlaps"])

    tokens = "array<struct<id: int, start: bigint, group: int>>"
    result = f"id {rows.schema['id'].dataType.simpleString()}, first {tokens}, second {tokens}, overlaps array<struct<first: int, second: int>>"
    return rows.mapInArrow(aligned, result)


def _linked(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair of ids and number of links of all tokens that share a group, each pair of a text once."""
    groups = 1 + int(a.group[-1]) if len(a.group) else 0
    sizes = [np.bincount(side.group, minlength=groups) for side in (a, b)]
    large = sizes[0] * sizes[1] > LARGE_GROUP
    parts = []
    for side in (a, b):
        columns = np.column_stack([side.group, side.ids, np.ones(len(side.ids), np.int64)])
        if large.any():  # each id of a large group once, with its number
            rest = large[side.group]
            different, times = np.unique(columns[rest, :2], axis=0, return_counts=True)
            columns = np.concatenate([columns[~rest], np.column_stack([different, times])])
            columns = columns[np.argsort(columns[:, 0], kind="stable")]
        parts.append(columns)
    (group, ids, times), (_, other_ids, other_times) = parts[0].T, parts[1].T
    firsts = np.searchsorted(parts[1][:, 0], np.arange(groups + 1))
    partners = np.diff(firsts)[group]
    left = np.repeat(np.arange(len(group)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(firsts[group], partners)
    text = a.text[np.searchsorted(a.group, group)][left]
    links, pairs = times[left] * other_times[right], ids[left] << SIDE | other_ids[right]
    order = np.lexsort([pairs, text])
    text, pairs = text[order], pairs[order]
    opens = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
    return text[opens], pairs[opens], np.add.reduceat(links[order], opens) if len(opens) else links


def _written(a: Side, b: Side, labels: list[str], second: int) -> Iterator[str]:
    """The groups of each text that has any, such as ``1,2|3;4|5``; ``labels`` has two entries for each id."""
    ends = [np.diff(side.group, append=-1) != 0 for side in (a, b)]
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    places = np.arange(len(a.ids)) + np.searchsorted(b.group, a.group), np.arange(len(b.ids)) + np.searchsorted(a.group, b.group, "right")
    codes[places[0]] = 2 * a.ids + ends[0]
    codes[places[1]] = second + 2 * b.ids + ends[1]
    text = np.empty(len(codes), np.int64)
    text[places[0]], text[places[1]] = a.text, b.text
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(codes)], strict=True):
        yield "".join(map(labels.__getitem__, codes[start:end].tolist()))[:-1]


def alignment_statistics(
    docs: DataFrame, ranks: dict[bytes, int], model: bytes, id_col: str = "doc_id", text_col: str = "text", min_share: float = 5e-7
) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for every row of ``docs``.

    Every token of ``ranks`` is linked to every token of ``model`` in its
    group.  A pair of ids counts in how many rows of ``docs`` it is linked.
    ``count_sum`` adds up these counts over a row's links, and ``n_best`` is
    the number of links whose count no other pair with the same first id
    exceeds.  ``groups_sha256`` is the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.  Rows without tokens (see :func:`aligned_tokens`)
    have zeros and an empty string.  Repeated rows count one by one.

    At most ``1 / min_share`` pairs are broadcast: those that make up at least
    this share of all pairs in all rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    sums = ["n_a", "n_b", "n_groups", "n_links"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _byte_level(tuple(ranks.items())), _pieces(model)
        labels = [f"{i}{mark}" for names, marks in ((first.names, ",|"), (second.names, ",;")) for i in range(len(names)) for mark in marks]
        for batch in batches:
            for place, texts in _blocks(batch.column(1)):
                a, b, _ = align(texts, first, second)
                text, pairs, links = _linked(a, b)
                size = len(texts)
                cuts = np.searchsorted(text, np.arange(size + 1)).astype(np.int32)
                digests = np.full(size, "", object)
                digests[np.unique(a.text)] = [hashlib.sha256(w.encode()).hexdigest() for w in _written(a, b, labels, 2 * len(first.names))]
                opened = np.flatnonzero(np.diff(a.group, prepend=-1))
                counts = [np.bincount(x, minlength=size) for x in (a.text, b.text, a.text[opened])]
                counts.append(np.bincount(text, links, size).astype(np.int64))
                columns = [*map(pa.array, counts), pa.array(digests, pa.string())]
                columns += [pa.ListArray.from_arrays(cuts, pa.array(pairs)), pa.ListArray.from_arrays(cuts, pa.array(links, pa.int32()))]
                yield pa.record_batch([batch.column(0).slice(place, size), *columns], ["id", *sums, "groups_sha256", "pairs", "links"])

    result = f"id {id_type}, {', '.join(f'{n} long' for n in sums)}, groups_sha256 string, pairs array<long>, links array<int>"
    aligned = store(rows.mapInArrow(linked, result).withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")

    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counted = store(counted, "linked-pairs")
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = max(1.0, min_share * total)
    highest = counted.groupBy(F.shiftright("pair", SIDE).cast("int").alias("a")).agg(F.max("n").alias("highest"))  # a row for each id of the vocabulary
    common = counted.where(F.col("n") >= least).join(F.broadcast(highest), F.shiftright("pair", SIDE).cast("int") == F.col("a"))
    table = common.select("pair", "n", (F.col("n") == F.col("highest")).alias("best")).sort("pair").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the common pairs of each row, and the other pairs."""
        known, n, best = shared.value
        for batch in batches:
            pairs, links = (batch.column(k).flatten().to_numpy() for k in (1, 2))
            row = np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            at, found = at[hit], links[hit].astype(np.int64)
            added = np.zeros((2, len(batch)), np.int64)
            np.add.at(added[0], row[hit], found * n[at])
            np.add.at(added[1], row[hit], found * best[at])
            cuts = np.searchsorted(row[~hit], np.arange(len(batch) + 1)).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(pairs[~hit]), pa.array(links[~hit])], ["pair", "links"])
            yield pa.record_batch([batch.column(0), *map(pa.array, added), pa.ListArray.from_arrays(cuts, rest)], ["row", "count_sum", "n_best", "rest"])

    part = aligned.select("row", "pairs", "links").mapInArrow(looked_up, "row long, count_sum long, n_best long, rest array<struct<pair: long, links: int>>")
    rare = (
        part.select("row", F.inline("rest"))
        .join(counted.where(F.col("n") < least), "pair")
        .join(F.broadcast(highest), F.shiftright("pair", SIDE).cast("int") == F.col("a"))
        .select("row", (F.col("links") * F.col("n")).alias("count_sum"), F.when(F.col("n") == F.col("highest"), F.col("links")).otherwise(0).cast("long").alias("n_best"))
    )
    totals = part.drop("rest").unionByName(rare).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.drop("pairs", "links").join(totals, "row").select("id", *sums, "n_best", "count_sum", "groups_sha256")
