"""Approximate queries against their exact counterparts, within each query's error bound."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import neighbours
from tessera.plans import approx, relevance, traffic
from tests.conftest import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_docs_per_term_within_5_percent(spark, folder):
    d = tables(folder)
    exact = (
        relevance.parse_vector_lines(spark, d)
        .groupBy("term_id")
        .agg(F.countDistinct("doc_id").alias("exact"))
    )
    est = approx.approx_distinct_docs_per_term(spark, d)
    rows = exact.join(est, "term_id", "full").collect()
    assert rows
    for r in rows:
        assert r["exact"] is not None and r["approx_docs"] is not None
        assert abs(r["approx_docs"] - r["exact"]) <= 0.05 * r["exact"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_vessels_per_station_day_within_5_percent(spark, folder):
    d = tables(folder)
    exact = {(r["day"], r["station"]): r["n_vessels"] for r in traffic.distinct_vessels_per_station_day(spark, d).collect()}
    est = {(r["day"], r["station"]): r["approx_vessels"] for r in approx.approx_distinct_vessels_per_station_day(spark, d).collect()}
    assert exact.keys() == est.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_speed_quantiles_rank_bound(spark, folder):
    d = tables(folder)
    speeds = {}
    for r in traffic.clean_positions(spark, d).where(F.col("speedoverground").isNotNull()).select("station", "speedoverground").collect():
        speeds.setdefault(r["station"], []).append(r["speedoverground"])
    out = approx.approx_speed_quantiles_per_station(spark, d).collect()
    assert {r["station"] for r in out} == speeds.keys()
    for r in out:
        values = sorted(speeds[r["station"]])
        n = len(values)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[col]
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_vessels_bounds(spark, folder):
    d = tables(folder)
    counts = {
        r["mmsi"]: r["n_positions"]
        for r in traffic.positions_per_vessel(spark, d).where(F.col("mmsi").isNotNull()).collect()
    }
    n = sum(counts.values())
    got = {r["mmsi"]: r["approx_positions"] for r in approx.approx_heavy_vessels(spark, d).collect()}
    for mmsi, c in counts.items():
        if c >= 0.01 * n:
            assert mmsi in got
        if c < 0.005 * n:
            assert mmsi not in got
    for mmsi, est in got.items():
        assert abs(est - counts[mmsi]) <= 0.001 * n


def test_heavy_hitters_one_pass_summary_on_skewed_keys(spark):
    # Made-up keys: one key holds a third of the rows, many keys are rare.
    rows = [("hot",)] * 3000 + [("warm",)] * 150 + [(f"k{i}",) for i in range(5850)]
    df = spark.createDataFrame(rows, "key string").repartition(7)
    from tessera.operators.approx import heavy_hitters

    got = {r["key"]: r["approx_count"] for r in heavy_hitters(df, 0.01, 0.001).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 9 and abs(got["warm"] - 150) <= 9


def test_minhash_jaccard_close_to_exact(spark):
    d = tables("sf0.01")
    exact = relevance.distinct_term_category_relevance(spark, d).select("category", "term_id", "stem", "jaccard")
    est = approx.approx_term_category_jaccard(spark, d)
    joined = exact.join(est, ["category", "term_id", "stem"], "left").fillna(0.0, subset=["approx_jaccard"])
    stats = joined.agg(
        F.avg(F.abs(F.col("jaccard") - F.col("approx_jaccard"))).alias("mae"), F.avg("jaccard").alias("mean"), F.corr("jaccard", "approx_jaccard").alias("r")
    ).first()
    # an answer of all zeros would be off by the mean index
    assert stats["mae"] < 0.7 * stats["mean"] and stats["r"] > 0.7


def neighbours_by_brute_force(pairs, k=5):
    docs = {}
    for doc, term in pairs:
        docs.setdefault(term, set()).add(doc)
    best = {}
    for a, in_a in docs.items():
        shared = ((b, len(in_a & in_b), len(in_a | in_b)) for b, in_b in docs.items() if a != b)
        best[a] = sorted((-n / union, -n, b) for b, n, union in shared if n)[:k]
    return docs, best


@pytest.mark.parametrize("source", ["sf0.01", "one document with many terms of its own"])
def test_term_neighbours_are_exact_and_rarely_missing(spark, source):
    if source == "sf0.01":
        terms = relevance.parse_vector_lines(spark, tables(source)).select("doc_id", "term_id")
    else:
        rows = [("long", f"t{i}") for i in range(600)] + [(f"d{i % 40}", f"t{i}") for i in range(0, 600, 3)]
        terms = spark.createDataFrame(rows + rows[:50], "doc_id string, term_id string")
    docs, best = neighbours_by_brute_force(terms.collect())
    got = {}
    for r in neighbours.approx_term_neighbours(terms).collect():
        both = len(docs[r.term_id] & docs[r.other_term_id])
        assert r.term_id != r.other_term_id and r.n_both == both
        assert r.jaccard == both / len(docs[r.term_id] | docs[r.other_term_id])
        got.setdefault(r.term_id, {})[r["rank"]] = (-r.jaccard, -r.n_both, r.other_term_id)
    for ranked in got.values():
        assert sorted(ranked) == list(range(1, len(ranked) + 1)) and len(ranked) <= 5
        assert [ranked[i] for i in sorted(ranked)] == sorted(ranked.values())
    wanted = [(a, b) for a, ranked in best.items() for score, _, b in ranked if score <= -0.2]
    found = {(a, b) for a, ranked in got.items() for _, _, b in ranked.values()}
    assert len(wanted) > 100
    assert sum(pair in found for pair in wanted) >= 0.95 * len(wanted)


def test_shared_documents_are_counted_over_all_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_DOCUMENTS", 7)
    docs = {f"t{k}": {d for d in range(60) if d % k == 0} for k in (1, 2, 3, 5, 59)}
    documents = spark.createDataFrame([(str(d), t) for t, own in docs.items() for d in own], "doc_id string, set_id string")
    sets = spark.createDataFrame([(t, len(own)) for t, own in docs.items()], "set_id string, n long")
    pairs = [(a, b) for a in docs for b in docs if a < b]
    got = neighbours._shared_documents(spark.createDataFrame(pairs, "set_id string, other_id string"), documents, sets).collect()
    assert {(*sorted((r.set_id, r.other_id)), r.n_both) for r in got} == {(a, b, len(docs[a] & docs[b])) for a, b in pairs}
    assert all(len(docs[r.set_id]) <= len(docs[r.other_id]) for r in got)
