"""Scoring texts with word counts and a log-frequency Bloom filter of word pairs.

Counts of pairs are quantised to powers of two.  A pair of level ``q`` is put
into the filter ``q`` times, once with each number up to ``q``; a reader probes
1, 2, 3, ... until one is missing (Talbot and Osborne, 2007).  The probability of
a word mixes what its predecessor suggests with its smoothed share of all words.

Words and pairs that make up a minimal share of the training text are
broadcast, so their number has a fixed bound.  Rarer words are looked up with a
join.  Rarer pairs are counted too: they are dealt by hash to parts of bounded
size, which texts send their pairs to.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import as_bytes, compressed
from tessera.sources.checkpoints import store

END = b"\n"  # closes every text; never a word, as it is white space
HELD = 1 << 20
BLOCK = 1 << 16
PART = 1 << 20  # training tokens for each part of the rarer pairs
PROBES = 6
COUNT_BITS = 36  # counts of words that are not broadcast
BITS_PER_ENTRY = 16
MIXERS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]


def tokens_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


class CountFilter:
    """Bloom filter that remembers about how often each key was counted, in powers of two from ``least``."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, least: float) -> None:
        self.least = least
        levels = 1 + np.log2(np.maximum(counts / least, 1)).astype(np.int64)
        entries = int(levels.sum())
        self.size = 1 << max(10, (entries * BITS_PER_ENTRY).bit_length())
        self.bits = np.zeros(self.size // 8, np.uint8)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in self._places(keys[levels >= level], level):
                np.bitwise_or.at(self.bits, place >> 3, (1 << (place & 7)).astype(np.uint8))

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        one, two = (self._mixed(keys.astype(np.uint64) + np.uint64(level * m % (1 << 64)), m) for m in MIXERS)
        for probe in range(PROBES):
            yield ((one + np.uint64(probe) * two) & np.uint64(self.size - 1)).astype(np.int64)

    @staticmethod
    def _mixed(keys: np.ndarray, multiplier: int) -> np.ndarray:
        keys = (keys ^ keys >> np.uint64(32)) * np.uint64(multiplier)
        return keys ^ keys >> np.uint64(29)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimated count of each key; 0 for those never added, but for rare false hits."""
        levels, alive = np.zeros(len(keys), np.int64), np.arange(len(keys))
        while len(alive):
            hit = np.ones(len(alive), bool)
            for place in self._places(keys[alive], int(levels[alive[0]]) + 1):
                hit &= (self.bits[place >> 3] >> (place & 7) & 1).astype(bool)
            alive = alive[hit]
            levels[alive] += 1
        return np.where(levels > 0, self.least * 2.0 ** (levels - 0.5), 0.0)


@dataclass(frozen=True)
class CommonWords:
    """What is broadcast: the common words with their counts, and the common pairs."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    parts: int
    pairs: CountFilter | None = None

    def rare(self, tokens: list[bytes]) -> list[bytes]:
        """The different words of a text that are not common, by first occurrence."""
        return list(dict.fromkeys(t for t in tokens if t not in self.numbers))

    def numbered(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words, -1 if not common, and keys of the pairs they end; the text follows an end.

        A key has the pair's part in the upper half and 32 bits of its hash in the lower.
        """
        get = self.numbers.get
        words = np.fromiter((get(t, -1) for t in tokens), np.int64, len(tokens))
        names = CountFilter._mixed(words.astype(np.uint64) + np.uint64(1), MIXERS[0])
        for k in np.flatnonzero(words < 0).tolist():
            names[k] = xxhash.xxh64_intdigest(tokens[k])
        before = np.append(names[-1:], names[:-1])
        keys = CountFilter._mixed(before * np.uint64(MIXERS[1]) + names, MIXERS[0])
        low = np.uint64(32)
        return words, ((keys >> low) * np.uint64(self.parts) >> low << low | keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``words`` holds ``token`` and ``n`` for the whole vocabulary, ``pairs`` the packed counts of all pairs that are not common."""

    words: DataFrame
    pairs: DataFrame
    total: int
    distinct: int
    common: CommonWords

    @property
    def mass(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)


def _word_counts(rows: DataFrame) -> DataFrame:
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                found.update(tokens_of(text))
                if len(found) > HELD:
                    yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["token", "n"])
                    found.clear()
        yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["token", "n"])

    return rows.mapInArrow(words, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _packed(counts: np.ndarray) -> bytes:
    """Compressed counts, most of which are small; eight bytes with their number come first."""
    return len(counts).to_bytes(8, "little") + pa.compress(counts.astype(np.int64).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], 8 * size, codec="zstd"), np.int64)


def _squeezed(values: np.ndarray) -> bytes:
    """Compressed steps between ``values``, which are small where these are in order."""
    return pa.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), codec="zstd", asbytes=True)


def _unsqueezed(data: bytes | pa.Buffer, kind: type, size: int) -> np.ndarray:
    steps = pa.decompress(data, size * np.dtype(kind).itemsize, codec="zstd")
    return np.cumsum(np.frombuffer(steps, kind), dtype=kind)


def _by_planes(values: np.ndarray) -> bytes:
    """Compressed float32 values rounded to three bytes, all first bytes before all second ones, because exponents are alike."""
    rounded = values.view(np.uint32) + np.uint32(128)
    return pa.compress(rounded.view(np.uint8).reshape(-1, 4)[:, 1:].T.tobytes(), codec="zstd", asbytes=True)


def _from_planes(data: bytes | pa.Buffer, size: int) -> np.ndarray:
    values = np.zeros((size, 4), np.uint8)
    values[:, 1:] = np.frombuffer(pa.decompress(data, 3 * size, codec="zstd"), np.uint8).reshape(3, -1).T
    return values.view(np.float32).ravel()


def _by_part(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each part with its place in ``keys``, which are ordered by part."""
    parts = keys >> 32
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
        yield int(parts[start]), slice(start, end)


def _pair_counts(rows: DataFrame, common: CommonWords, least: float) -> DataFrame:
    """Packed counts of all pairs: for each part a row with those counted ``least`` times or more, and one with the others."""
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def packed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
            found = [(part, _squeezed(keys[at].astype(np.uint32)), _packed(counts[at])) for part, at in _by_part(keys)]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found) if found else ((), (), ()), kinds)], ["part", "keys", "counts"])

        for batch in batches:
            for text in as_bytes(batch.column(0)):
                held.append(shared.value.numbered(tokens_of(text))[1])
                size += len(held[-1])
                if size > 2 * HELD:
                    yield packed()
                    held.clear()
                    size = 0
        yield packed()

    def merged(table: pa.Table) -> pa.Table:
        each = [_unpacked(c) for c in table["counts"].to_pylist()]
        keys = np.concatenate([_unsqueezed(k, np.uint32, len(c)) for k, c in zip(table["keys"].to_pylist(), each, strict=True)])
        counts = np.concatenate(each)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        keys, counts = keys[starts], np.add.reduceat(counts[order], starts)
        often = counts >= least
        columns = [[_squeezed(keys[x]) for x in (often, ~often)], [_packed(counts[x]) for x in (often, ~often)]]
        return pa.table([pa.array([table["part"][0].as_py()] * 2, pa.int32()), *(pa.array(c, pa.binary()) for c in columns), pa.array([True, False])], ["part", "keys", "counts", "common"])

    kinds = [pa.int32(), pa.binary(), pa.binary()]
    return (
        rows.mapInArrow(counted, "part int, keys binary, counts binary")
        .groupBy("part")
        .applyInArrow(merged, "part int, keys binary, counts binary, common boolean")
    )


def learn_language_model(docs: DataFrame, text_col: str = "text", min_share: float = 5e-7) -> LanguageModel:
    """Count the words and word pairs of all rows of ``docs``; null counts as an empty text.

    At most ``1 / min_share`` words, and as many pairs, are broadcast: those
    that make up at least this share of all tokens.  The others are stored.
    """
    rows = docs.select(F.col(text_col).alias("text"))
    words = store(_word_counts(rows), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = max(1.0, min_share * total)
    common = words.where(F.col("n") >= least).orderBy(F.desc("n"), "token").toArrow()
    numbers = {token: k for k, token in enumerate(common["token"].to_pylist())}
    held = CommonWords(numbers, common["n"].to_numpy().astype(np.int64), 1 + total // PART)
    pairs = store(_pair_counts(rows, held, least), "pair-counts")
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for part in pairs.where("common").toArrow().to_pylist():
        counts.append(_unpacked(part["counts"]))
        keys.append(_unsqueezed(part["keys"], np.uint32, len(counts[-1])).astype(np.int64) | part["part"] << 32)
    filled = CountFilter(np.concatenate(keys), np.concatenate(counts), least)
    return LanguageModel(words, pairs.where("NOT common").drop("common"), total, distinct, replace(held, pairs=filled))


def score_texts(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", pair_weight: float = 0.05
) -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    Tokens are the words, lower-cased in A-Z, and one end.  ``base_score`` is
    the log10 probability by single words, smoothed by half a count; ``score``
    gives the pair's share the weight ``pair_weight`` and single words the
    rest.  Null counts as an empty text; repeated rows and rows without an id
    are scored like any other; other columns are ignored.
    """
    shared, mass = docs.sparkSession.sparkContext.broadcast(model.common), model.mass
    both = F.col(id_col), F.col(text_col)
    rows = docs.select(F.xxhash64(*both).alias("key"), F.hash(*both).bitwiseAND(0xFFFF).alias("check"), both[0].alias("id"), both[1].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    odds = pair_weight / (1 - pair_weight)

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places, found = [], [], []
            for k, text in enumerate(as_bytes(batch.column(2))):
                rare = shared.value.rare(tokens_of(text))
                owners += [k] * len(rare)
                places += range(len(rare))
                found += rare
            keys = [batch.column(k).take(pa.array(owners, pa.int64())) for k in (0, 1)]
            yield pa.record_batch([*keys, pa.array(places, pa.int32()), pa.array(found, pa.binary())], ["key", "check", "place", "token"])

    def scored(rows: list[int], texts: list[list[bytes]], rare: list[list[int] | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Sums over each text, computed for a block of texts at once; and row, key and weight of each pair to look up."""
        common, lengths = shared.value, np.array([len(tokens) for tokens in texts])
        words, keys = (np.concatenate(c) for c in zip(*map(common.numbered, texts), strict=True))
        counts = np.append(common.counts, 0)[words]
        starts = np.cumsum([0, *lengths[:-1]])
        for start, tokens, found in zip(starts.tolist(), texts, rare, strict=True):
            if found:
                at = np.flatnonzero(words[start : start + len(tokens)] < 0)
                names = [tokens[k] for k in at.tolist()]
                n = dict(zip(dict.fromkeys(names), found, strict=True))
                counts[start + at] = [n[name] for name in names]
        single = (counts + 0.5) / mass
        before = np.append(0, counts[:-1])
        before[starts] = counts[starts + lengths - 1]
        gain = np.full(len(words), np.log10(1 - pair_weight))
        at = np.flatnonzero((counts > 0) & (before > 0))  # no other pair can have been seen
        # a pair is no more frequent than its words, so pairs of common words are all that can be common
        often, both = np.zeros(len(at)), np.minimum(counts[at], before[at]) >= common.pairs.least
        often[both] = common.pairs.counts(keys[at[both]])
        hit, rest = at[often > 0], at[often == 0]
        gain[hit] += np.log10(1 + odds * np.minimum(1, often[often > 0] / before[hit]) / single[hit])
        sums = [np.add.reduceat(c, starts) for c in ((counts > 0).astype(np.int64), np.log10(single), gain)]
        return [lengths, *sums], [np.repeat(rows, lengths)[rest], keys[rest], (odds / before[rest] / single[rest]).astype(np.float32)]

    fields = [("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("weights", pa.binary()), ("owners", pa.binary())]
    sums = [("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("gain", pa.float64())]

    gained = [("owners", pa.binary()), ("gains", pa.binary()), ("texts", pa.int32())]

    def batch_of(columns: dict[str, pa.Array], id_kind: pa.DataType, extra: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
        """``columns``, with nulls for the others."""
        names = [*extra, ("block", pa.int64()), ("row", pa.int64()), ("id", id_kind), *sums]
        size = len(next(iter(columns.values())))
        return pa.record_batch([columns[n].cast(t) if n in columns else pa.nulls(size, t) for n, t in names], [n for n, _ in names])

    def first_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each text, and packed pairs for each part; the texts of a batch form a block."""
        held: list[list[np.ndarray]] = []
        waiting, kind, unpack = 0, pa.null(), zstandard.ZstdDecompressor().decompress

        def packed(block: int) -> pa.RecordBatch:
            owners, keys, weights = (np.concatenate(c) for c in zip(*held, strict=True))
            order = np.argsort(keys >> 32, kind="stable")
            owners, keys, weights = owners[order], keys[order], weights[order]
            found = [(part, keys[at].astype(np.uint32).tobytes(), _by_planes(weights[at]), _squeezed(owners[at] - block), block) for part, at in _by_part(keys)]
            names = ["part", "keys", "weights", "owners", "block"]
            return batch_of({n: pa.array(c, dict(fields).get(n, pa.int64())) for n, c in zip(names, zip(*found) if found else ((),) * 5)}, kind, fields)

        for batch in batches:
            kind, out = batch.schema.field(1).type, []
            numbers, rare = batch.column(0).to_pylist(), batch.column(3)
            texts: list[list[bytes]] = []
            size = 0
            for end, text in enumerate(as_bytes(batch.column(2)), 1):
                texts.append(tokens_of(unpack(text)))
                size += len(texts[-1])
                if len(texts) == 64 or size > BLOCK or end == len(numbers):
                    start = end - len(texts)
                    done, pairs = scored(numbers[start:end], texts, rare[start:end].to_pylist())
                    out.append(done)
                    held.append(pairs)
                    waiting += len(pairs[0])
                    texts, size = [], 0
                if waiting > HELD or end == len(numbers):
                    yield packed(numbers[0])
                    held.clear()
                    waiting = 0
            if out:
                columns = {n: pa.array(np.concatenate(c)) for (n, _), c in zip(sums, zip(*out, strict=True), strict=True)}
                parts = pa.array(np.array(numbers) % shared.value.parts)
                block = pa.repeat(numbers[0], len(numbers))
                yield batch_of({"part": parts, "block": block, "row": batch.column(0), "id": batch.column(1), **columns}, kind, fields)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums as they are, and what the pairs of a part add to each text; a part's counts come before its pairs."""
        part, known, counts = -1, np.empty(0, np.uint32), np.empty(0, np.int64)
        for batch in batches:
            kind, found = batch.schema.field("id").type, []
            for k, here in enumerate(batch["part"].to_pylist()):
                if batch["counts"][k].is_valid:
                    part, counts = here, _unpacked(batch["counts"][k].as_py())
                    known = _unsqueezed(batch["keys"][k].as_buffer(), np.uint32, len(counts))
                elif batch["keys"][k].is_valid and here == part and len(known):
                    keys = np.frombuffer(batch["keys"][k].as_buffer(), np.uint32)
                    weights = _from_planes(batch["weights"][k].as_buffer(), len(keys))
                    rows = _unsqueezed(batch["owners"][k].as_buffer(), np.int64, len(keys))
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    gain = np.log10(1 + np.where(known[at] == keys, counts[at], 0) * weights.astype(np.float64))
                    starts = np.flatnonzero(np.diff(rows, prepend=-1))
                    found.append((batch["block"][k].as_py(), _squeezed(rows[starts]), _by_planes(np.add.reduceat(gain, starts).astype(np.float32)), len(starts)))
            texts = batch.filter(batch["row"].is_valid())
            yield batch_of({n: texts[n] for n in ("block", "row", "id", *dict(sums))}, kind, gained)
            if found:
                yield batch_of(dict(zip(("block", "owners", "gains", "texts"), map(pa.array, zip(*found)))), kind, gained)

    def added(block: pa.Table) -> pa.Table:
        """The texts of a block with the sums of all gains."""
        texts, packed = block.filter(block["row"].is_valid()), block.filter(block["gains"].is_valid())
        rows = texts["row"].to_numpy() - block["block"][0].as_py()
        gain = np.zeros(1 + int(rows.max(initial=0)))
        gain[rows] = texts["gain"].to_numpy()
        for owners, gains, size in zip(*(packed[n].to_pylist() for n, _ in gained), strict=True):
            gain[_unsqueezed(owners, np.int64, size)] += _from_planes(gains, size)
        return texts.select(["id", "n_tokens", "known", "base"]).append_column("score", pa.array(texts["base"].to_numpy() + gain[rows]))

    # a rare word's place and count share one number, as its count has a bound
    numbered = F.shiftleft(F.col("place").cast("long"), COUNT_BITS).bitwiseOR(F.coalesce("n", F.lit(0)))
    rare = (
        rows.select("key", "check", "text")
        .mapInArrow(rare_words, "key long, check int, place int, token binary")
        .join(model.words, "token", "left")
        .groupBy("key", "check")
        .agg(F.sort_array(F.collect_set(numbered)).alias("found"))
        .select("key", "check", F.transform("found", lambda n: n.bitwiseAND((1 << COUNT_BITS) - 1)).alias("rare"))
    )
    # numbered where they are scored, as equal rows have equal keys
    texts = rows.withColumn("text", compressed("text")).join(rare, ["key", "check"], "left")
    texts = texts.select(F.monotonically_increasing_id().alias("row"), "id", "text", "rare")
    result = f"block long, row long, id {id_type}, n_tokens long, known long, base double, gain double"
    asked = texts.mapInArrow(first_part, f"part int, keys binary, counts binary, weights binary, owners binary, {result}")
    answered = (
        asked.unionByName(model.pairs, allowMissingColumns=True)
        .repartition("part")
        .sortWithinPartitions("part", F.col("counts").isNull())
        .mapInArrow(looked_up, f"owners binary, gains binary, texts int, {result}")
    )
    totals = answered.groupBy("block").applyInArrow(added, f"id {id_type}, n_tokens long, known long, base double, score double")
    return totals.select(
        "id", "n_tokens", F.col("known").alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score"
    )
