"""Suffix arrays against plain sorting, on made-up sequences."""

import random
import tracemalloc

from tessera.llm.suffix_sorting import suffix_array


def test_order_equals_plain_sorting():
    rng = random.Random(1)
    cases = [[], [0], [0] * 50, [1, 0] * 30, [0, 1] * 30, [2, 1, 0], [0, 1, 2, 9]]
    cases += [[rng.randrange(k % 5 + 1) for _ in range(rng.randrange(80))] for k in range(600)]
    cases += [(part := [rng.randrange(3) for _ in range(9)]) * 4 + part[: k % 9] for k in range(100)]
    for symbols in cases:
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:]), symbols


def test_memory_for_each_symbol():
    symbols = list(range(1, 50_001))
    random.Random(2).shuffle(symbols)
    tracemalloc.start()
    suffix_array(symbols)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 * len(symbols)
