"""Category rules and groups against plain counting and plain joining."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tessera.operators import categories
from tessera.plans import relevance
from tests.compare import assert_same_rows
from tests.conftest import tables


def slow_rules(assignments):
    docs = defaultdict(set)
    for doc, category in assignments:
        docs[doc].add(category)
    counts = Counter(s for some in docs.values() for n in range(1, len(some) + 1) for s in combinations(sorted(some), n))
    rules = []
    for items, both in counts.items():
        for then in items if len(items) > 1 and both >= max(5, len(docs) / 100) else ():
            given = tuple(c for c in items if c != then)
            if both / counts[given] >= 0.5:
                rules.append((" ".join(given), then, counts[given], both, both / counts[given], both / counts[given] / (counts[then,] / len(docs))))
    return rules


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_of_stored_documents(spark, folder):
    assignments = [(r.doc_id, r.category) for r in relevance.parse_topic_lines(spark, tables(folder)).collect()]
    expected = slow_rules(assignments)
    assert expected
    assert_same_rows([tuple(r) for r in relevance.category_rules(spark, tables(folder)).collect()], expected)


def test_rules_at_the_limits(spark):
    rows = [(f"d{k}", c) for k in range(500) for c in ("a", "b" if k < 5 else "x", "B" if k < 4 else "y", *("c" * (k % 2)))] + [("d0", "a")]
    got = categories.category_rules(spark.createDataFrame(rows, "doc_id string, category string"))
    assert_same_rows([tuple(r) for r in got.collect()], slow_rules(rows))
    assert categories.category_rules(spark.createDataFrame([], "doc_id string, category string")).count() == 0


def slow_joins(pairs):
    group, joins = {}, []
    for a, b, jaccard in sorted(pairs, key=lambda p: (-p[2], p[0], p[1])):
        one, two = (group.setdefault(c, {c}) for c in (a, b))
        if one is not two:
            one |= two
            group |= dict.fromkeys(one, one)
            joins.append((a, b, jaccard, len(one)))
    return joins


@pytest.mark.parametrize("per_task", [1 << 18, 1])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hierarchy(spark, monkeypatch, folder, per_task):
    monkeypatch.setattr(categories, "PAIRS_PER_TASK", per_task)
    pairs = [(r.category_a, r.category_b, r.jaccard) for r in relevance.category_pair_overlap(spark, tables(folder)).collect()]
    assert len(pairs) > 20
    assert_same_rows([tuple(r) for r in relevance.category_hierarchy(spark, tables(folder)).collect()], slow_joins(pairs))
