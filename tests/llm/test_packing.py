"""Packing by exact round trips, with the tokenizer library as the judge of ids."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import best_fit, matrix_packing
from tessera.llm.tokens import read_special_tokens, read_vocabulary

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs the vocabulary files of TOKENIZER_DIR")
CAPACITY = 64


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    pieces = ["word ", "Überfall ", "12345", "\n\n", "  ", "don't ", "日本語", "🙂", "<|endoftext|>", "é", "\t", "x" * 50, "'s"]
    made = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(150)]
    return [*made, None, "", " ", "long text " * 3000]


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string").repartition(2)


def test_best_fit(docs, ids):
    rows = best_fit.pack_documents(docs, read_vocabulary(PATH), read_special_tokens(PATH), capacity=CAPACITY, most_open=8).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.id].append(r)
    assert found.keys() == ids.keys()
    for i, own in found.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == CAPACITY for r in own[1:])
        for r in own:
            part = np.array(ids[i][r.start : r.start + r.length], "<u4")
            assert len(part) == r.length and zlib.crc32(part) == r.ids_crc32
        assert sum(r.length for r in own) == len(ids[i])
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        assert sum(n for _, n in parts) <= CAPACITY
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / CAPACITY + 2
    assert best_fit.pack_documents(docs.limit(0), read_vocabulary(PATH)).count() == 0


def test_fullest_closes_first():
    held = best_fit.OpenSequences(10, 2)
    assert [held.place(n) for n in (7, 8, 9)] == [(0, 0), (1, 0), (2, 0)]
    # sequence 1 was the fullest when the third one opened
    assert held.place(3) == (0, 7)


def test_matrices(docs, ids):
    rows = matrix_packing.packed_matrices(docs, read_vocabulary(PATH), read_special_tokens(PATH), capacity=CAPACITY, block_tokens=2000).collect()
    found = defaultdict(dict)
    for r in rows:
        assert len(r.ids) == len(r.positions) == CAPACITY and r.cumulative_lengths[-1] == r.n_tokens
        for a, b, i, start in zip(r.cumulative_lengths[:-1], r.cumulative_lengths[1:], r.doc_ids, r.starts, strict=True):
            assert r.positions[a:b] == list(range(b - a))
            found[i][start] = r.ids[a:b]
    assert {i: [t for s in sorted(p) for t in p[s]] for i, p in found.items()} == ids
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert matrix_packing.packed_matrices(docs.limit(0), read_vocabulary(PATH)).count() == 0


def test_tightest_space_wins():
    rng = random.Random(7)
    space, plain = matrix_packing.FreeSpace(100), []
    for k in range(2000):
        if rng.random() < 0.5:
            free = rng.randrange(1, 101)
            space.put(free, k)
            plain.append(free)
        else:
            length = rng.randrange(1, 101)
            best = min((f for f in plain if f >= length), default=None)
            found = space.tightest(length)
            assert (found[0] if found else None) == best
            if found:
                plain.remove(best)
