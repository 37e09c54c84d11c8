"""The count store against a recount of all rows, with repeated documents and a merge that stops midway."""

from __future__ import annotations

from pathlib import Path

import pytest

from tessera.operators import relevance
from tessera.plans import relevance_store

TERMS = [[("d1", "1"), ("d1", "2"), ("d2", "1")], [("d1", "2"), ("d3", "3")]]
CATEGORIES = [[("d1", "A"), ("d3", "B")], [("d1", "B"), ("d2", "A"), ("d2", "A")]]


def frames(spark, terms, categories):
    return spark.createDataFrame(terms, "doc_id string, term_id string"), spark.createDataFrame(categories, "doc_id string, category string")


def recount(spark, batches):
    terms, categories = frames(spark, sum(TERMS[:batches], []), sum(CATEGORIES[:batches], []))
    counts = relevance.relevance_counts(relevance.by_document(terms, "term_id"), categories)
    return sorted(map(tuple, counts.select("term_id", "category", "n_both", "n_term", "n_category").collect()))


def stored(spark, store):
    return sorted(map(tuple, relevance_store.merged_pairs(spark, store).collect()))


def test_batches_add_up_and_leave_earlier_files_alone(spark, tmp_path):
    store = str(tmp_path / "store")
    relevance_store.merge_batch(spark, store, "one", *frames(spark, TERMS[0], CATEGORIES[0]))
    assert stored(spark, store) == recount(spark, 1)
    before = {p: p.stat().st_mtime_ns for p in Path(store).rglob("*.parquet")}
    relevance_store.merge_batch(spark, store, "two", *frames(spark, TERMS[1], CATEGORIES[1]))
    relevance_store.merge_batch(spark, store, "two", *frames(spark, TERMS[1], CATEGORIES[1]))
    assert stored(spark, store) == recount(spark, 2)
    assert {p: p.stat().st_mtime_ns for p in before} == before


def test_a_merge_that_stops_midway_counts_only_when_redone(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    relevance_store.merge_batch(spark, store, "one", *frames(spark, TERMS[0], CATEGORIES[0]))
    second = frames(spark, TERMS[1], CATEGORIES[1])
    with monkeypatch.context() as broken, pytest.raises(KeyError):
        # without its schema the commit, written last, fails
        broken.setattr(relevance_store, "SCHEMAS", {k: v for k, v in relevance_store.SCHEMAS.items() if k != "commits"})
        broken.setattr(relevance_store, "committed", lambda spark, store: spark.createDataFrame([(None, "one")], "file string, batch string"))
        relevance_store.merge_batch(spark, store, "two", *second)
    assert (tmp_path / "store" / "pairs" / "batch=two").exists()
    assert stored(spark, store) == recount(spark, 1)
    relevance_store.merge_batch(spark, store, "two", *second)
    assert stored(spark, store) == recount(spark, 2)
