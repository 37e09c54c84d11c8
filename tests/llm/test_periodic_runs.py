"""Periodic runs against a brute-force search; all texts are made up for the tests."""

import random

import numpy as np

from tessera.llm import periodic_runs
from tessera.llm.text import window_minima


def slow_runs(words, min_length=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_length, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return found


def odd_texts():
    rng = random.Random(2)
    for k in range(130):
        letters = "ab" if k % 3 else "abcdefgh"
        words = [rng.choice(letters) for _ in range(rng.randrange(0, 60))]
        for _ in range(rng.randrange(4)):
            period = [rng.choice(letters) for _ in range(rng.choice([1, 2, 5, 13, 50, 70, 130]))]
            if rng.random() < 0.4:  # a long period that mostly repeats a short one itself
                period = (period[:3] * 100)[: rng.randrange(40, 260)]
            words += (period * 4)[: rng.randrange(2 * len(period), 4 * len(period))]
            words += [rng.choice(letters) for _ in range(rng.randrange(3))]
        yield words


def test_runs_equal_brute_force():
    for words in odd_texts():
        numbers = np.array([ord(w) for w in words], np.int64)
        if len(words):
            assert periodic_runs.runs_of(numbers, len(words)) == slow_runs(words), "".join(words)


def test_window_minima():
    rng = np.random.default_rng(4)
    for size in (1, 2, 7, 50):
        values = rng.integers(0, 9, 200, dtype=np.uint64)
        expected = [k + int(values[k : k + size].argmin()) for k in range(len(values) - size + 1)]
        assert window_minima(values, size).tolist() == expected
    assert len(window_minima(np.empty(0, np.uint64), 3)) == 0


def test_table_of_texts(spark):
    texts = [None, "", " \n ", "one " * 12, "one " * 11, "É é " * 9 + "end", "x" * 100_000, "a b c\t" * 20_000, "a b c d " * 3 + "a b"]
    texts += [" ".join(words) for words in odd_texts()][:60]
    rows = [(k // 2 if k > 50 else k, text, "x") for k, text in enumerate(texts)] + [(None, "one " * 12, "y")]
    got = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3))
    found = sorted(((r.id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in got.collect()), key=str)
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        runs = slow_runs(words) if len(words) < 10_000 else {(0, len(words)): 3}
        dropped = {k for (start, end), period in runs.items() for k in range(start + period, end)}
        listed = sorted(((start, end - start, period) for (start, end), period in runs.items()), key=lambda r: (r[0], r[2]))
        expected.append((i, len(words), listed, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert found == sorted(expected, key=str)
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
