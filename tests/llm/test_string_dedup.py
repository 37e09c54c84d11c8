"""Removal of repeated strings against brute force; all texts are made up for the tests."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm import string_dedup


def made_up_rows():
    rng = random.Random(9)
    pool = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(5, 90))) for _ in range(14)]
    rows = []
    for k in range(90):
        text = "".join(rng.choice(pool) for _ in range(rng.randrange(4)))
        if text and k % 2:
            at = rng.randrange(len(text))
            text = text[:at] + "X" + text[at + 1 :]
        rows.append((k if k % 10 else None, text))
    return [*rows, (300, None), (301, ""), (302, "z" * 500), (303, "ab" * 90), (7, "twice the same row and id, long enough"), (7, "twice the same row and id, long enough")]


def expected_of(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[k : k + window] for t in texts for k in range(len(t) - window + 1))
    expected = Counter()
    for (i, _), t in zip(rows, texts):
        gone = {b for k in range(len(t) - window + 1) if seen[t[k : k + window]] > 1 for b in range(k, k + window)}
        spans = sum(1 for b in gone if b - 1 not in gone)
        expected[i, len(t), len(gone), spans, bytes(b for k, b in enumerate(t) if k not in gone)] += 1
    return expected


def test_repeated_strings(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, anchor int").repartition(3)
    for window, many in ((13, 16384), (30, 16384), (30, 0), (75, 3)):
        monkeypatch.setattr(string_dedup, "MANY", many)
        got = Counter((r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in string_dedup.drop_repeated_strings(docs, window=window).collect())
        assert got == expected_of(rows, window)
        assert sum(removed for _, _, removed, _, _ in got) > 500
    assert string_dedup.drop_repeated_strings(docs.where("false")).count() == 0


def test_long_texts_take_little_memory(monkeypatch):
    text = random.Random(4).randbytes(1 << 21)
    tracemalloc.start()
    found = string_dedup.passages(text, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * len(text)
    monkeypatch.setattr(string_dedup, "PART", len(text))
    at_once = string_dedup.passages(text, 400)
    for starts, windows, anchors, places in (found, at_once):
        assert starts.tolist() == (np.cumsum(windows) - windows).tolist() and windows.sum() == len(text) - 399
    for of_window in (lambda starts, windows, anchors, places: np.repeat(anchors, windows), lambda starts, windows, anchors, places: np.repeat(starts + places, windows)):
        assert (of_window(*found) == of_window(*at_once)).all()


def test_batches_are_cut_by_the_length_of_their_texts(monkeypatch):
    monkeypatch.setattr(string_dedup, "PART", 100)
    texts = ["é" * (k % 40) if k % 7 else None for k in range(300)] + ["z" * 1000, "", "end"]
    cut = list(string_dedup.small_batches([pa.record_batch([pa.array(texts)], ["text"]), pa.record_batch([pa.array([], pa.string())], ["text"])]))
    assert [t for batch in cut for t in batch.column(0).to_pylist()] == texts
    assert all(batch.num_rows == 1 or sum(len((t or "").encode()) for t in batch.column(0).to_pylist()[1:]) <= 100 for batch in cut)
