"""Language identification with Bloom filters that answer for all languages at once.

Each language is known by the byte n-grams that make up a minimal share of its
texts.  They are stored in one bit-sliced Bloom filter: every slot is a mask
with one bit per language, so the slots of an n-gram, combined by AND, name all
languages that contain it.  A text's language is the one with the most hits
after the filter's expected false positives are taken out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import as_bytes

GRAM = 4
PROBES = 3
BLOCK = 1 << 20
PER_WORD = 64
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
UNKNOWN = "und"


def grams(text: bytes) -> Iterator[np.ndarray]:
    """All windows of four bytes of the lower-cased, space-framed text, as integers, in bounded blocks."""
    data = np.frombuffer(b" " + text.lower() + b"  ", np.uint8)
    for start in range(0, len(data) - GRAM + 1, BLOCK):
        part = data[start : start + BLOCK + GRAM - 1].astype(np.uint32)
        yield part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters: ``slots[w][s]`` masks the languages ``64 w .. 64 w + 63`` of slot ``s``."""

    languages: list[str]
    slots: np.ndarray
    false_hits: np.ndarray

    @classmethod
    def of(cls, known: dict[str, np.ndarray], slot_bits: int) -> LanguageFilter:
        slots = np.zeros((-(-len(known) // PER_WORD), 1 << slot_bits), np.uint64)
        filled = []
        for k, own in enumerate(known.values()):
            bit = np.uint64(1 << k % PER_WORD)
            for places in cls._places(own, slot_bits):
                slots[k // PER_WORD][places] |= bit
            filled.append(np.count_nonzero(slots[k // PER_WORD] & bit) / (1 << slot_bits))
        return cls(list(known), slots, np.array(filled) ** PROBES)

    @staticmethod
    def _places(values: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
        for multiplier in MULTIPLIERS:
            yield (values.astype(np.uint64) * multiplier) >> np.uint64(64 - slot_bits)

    def shares(self, text: bytes) -> np.ndarray:
        """For each language the share of the text's n-grams that it contains, corrected for false positives."""
        hits, total = np.zeros(len(self.languages)), 0
        slot_bits = self.slots.shape[1].bit_length() - 1
        for block in grams(text):
            total += len(block)
            places = list(self._places(block, slot_bits))
            for w, slots in enumerate(self.slots):
                masks = slots[places[0]]
                for p in places[1:]:
                    masks &= slots[p]
                for k in range(w * PER_WORD, min(len(hits), (w + 1) * PER_WORD)):
                    hits[k] += np.count_nonzero(masks & np.uint64(1 << k % PER_WORD))
        return np.clip((hits / max(1, total) - self.false_hits) / (1 - self.false_hits), 0, 1)


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", min_share: float = 2e-5, slot_bits: int = 20
) -> LanguageFilter:
    """Fit the filters on all rows of ``labelled`` with a language and a text.

    A language keeps the n-grams that make up at least ``min_share`` of its
    own, so it holds at most ``1 / min_share`` of them however much text is
    read.  Languages are ordered by their amount of text, then by name, which
    decides ties.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[np.ndarray]] = {}
        size: Counter[str] = Counter()

        def settle(lang: str) -> None:
            values, counts = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            if lang in found:
                both = np.concatenate([found[lang][0], values])
                values, place = np.unique(both, return_inverse=True)
                counts = np.bincount(place, np.concatenate([found[lang][1], counts])).astype(np.int64)
            found[lang] = values, counts

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, (values, counts) in found.items():
                columns = [pa.array([lang] * len(values)), pa.array(values, pa.int64()), pa.array(counts, pa.int64())]
                yield pa.record_batch(columns, ["lang", "gram", "n"])
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                for block in grams(text):
                    waiting.setdefault(lang, []).append(block)
                    size[lang] += len(block)
                    if size[lang] > BLOCK:
                        settle(lang)
                        size[lang] = 0
            if sum(len(values) for values, _ in found.values()) > 4 * BLOCK:
                yield from counted()
        for lang in list(waiting):
            settle(lang)
        yield from counted()

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").where(F.col("n") >= min_share * F.col("total")).toArrow().to_pandas()
    known = {lang: own["gram"].to_numpy(np.uint32) for (_, lang), own in common.assign(order=-common["total"]).groupby(["order", "lang"])}
    return LanguageFilter.of(known, slot_bits)


def identify(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> Column:
    """Column ``struct(lang, score)`` for a text column of ``docs``.

    ``lang`` is a learned language, or ``und`` with score 0 where the text is
    null, has no letter, or nothing was learned.  ``score`` is the corrected
    share of the text's n-grams that the language contains.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def best(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in as_bytes(texts):
            shares = shared.value.shares(text)
            k = int(shares.argmax())
            names.append(shared.value.languages[k])
            scores.append(float(shares[k]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)), best(text_col)).otherwise(unknown)
