"""Document themes: no theme swallows the collection, and documents of a theme tend to share categories."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tessera.operators import themes
from tessera.plans import relevance
from tests.conftest import tables


def test_themes_agree_with_categories(spark):
    d = tables("sf0.01")
    found = relevance.document_themes(spark, d)
    theme = dict(found.collect())
    vectors = relevance.parse_vector_lines(spark, d)
    assert found.count() == len(theme) == vectors.select("doc_id").distinct().count()
    assert set(theme.values()) <= set(range(20))
    assert max(Counter(theme.values()).values()) <= len(theme) / 2

    categories = defaultdict(set)
    for r in relevance.parse_topic_lines(spark, d).collect():
        categories[r["doc_id"]].add(r["category"])
    same, everywhere = [], []
    for a, b in combinations([i for i in theme if i in categories], 2):
        agreement = len(categories[a] & categories[b]) / len(categories[a] | categories[b])
        everywhere.append(agreement)
        if theme[a] == theme[b]:
            same.append(agreement)
    assert sum(same) / len(same) >= 1.2 * sum(everywhere) / len(everywhere)

    terms = spark.read.parquet(str(Path(urlparse(found.inputFiles()[0]).path).parent.parent / "terms")).collect()
    assert {r["theme"] for r in terms} == set(theme.values())
    assert all(1 <= r["rank"] <= 10 for r in terms)


@pytest.mark.parametrize("rows", [[], [("a", "1")], [("a", "1"), ("b", "1"), ("b", "2")], [(f"d{i}", str(i % 3)) for i in range(50)]])
def test_tiny_collections(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id string, term_id string")
    assert {r["doc_id"] for r in themes.document_themes(docs).collect()} == {d for d, _ in rows}
