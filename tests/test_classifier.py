"""The category classifier on held-out documents against the most-frequent-category baseline."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import exp, log

import pytest
from pyspark.sql import functions as F

from tessera.operators.classifier import ALPHA, category_classifier, first_vectors, held_out, micro_f1
from tessera.plans import relevance
from tests.conftest import tables
from tests.test_plans import plan_text


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_classifier_beats_majority_baseline(spark, folder):
    d = tables(folder)
    predicted = relevance.category_classifier(spark, d)
    assert predicted.columns == ["doc_id", "category", "score"]
    labels = relevance.parse_topic_lines(spark, d).select("doc_id", "category").distinct()
    vec_docs = first_vectors(relevance.parse_vector_lines(spark, d)).select("doc_id").distinct()
    both = vec_docs.join(labels.select("doc_id").distinct(), "doc_id")
    test_docs = both.where(held_out(F.col("doc_id")))
    train_docs = both.where(~held_out(F.col("doc_id")))
    truth = labels.join(test_docs, "doc_id")
    top = labels.join(train_docs, "doc_id").groupBy("category").count().orderBy(F.desc("count"), "category").first()["category"]
    baseline = test_docs.select("doc_id", F.lit(top).alias("category"))
    assert predicted.join(test_docs, "doc_id", "left_anti").count() == 0
    assert predicted.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    f1, base = micro_f1(predicted, truth), micro_f1(baseline, truth)
    assert f1 >= base + 0.1, (f1, base)


def computed_by_hand(vectors, labels):
    """Scores of all categories that share a term with a held-out document."""
    train = [d for d in vectors if d in labels and int(d) % 5]
    n_t, n_tc, n_c, d_c = Counter(), Counter(), Counter(), Counter()
    for d in train:
        n_t.update(vectors[d])
        d_c.update(labels[d])
        for c in labels[d]:
            n_c[c] += sum(vectors[d].values())
            n_tc.update({(t, c): w for t, w in vectors[d].items()})
    total, av = sum(n_t.values()), ALPHA * len(n_t)
    found = {}
    for d in (d for d in vectors if d in labels and int(d) % 5 == 0):
        for c in {c for t, c in n_tc if t in vectors[d]}:
            odds = log(d_c[c]) - log(len(train) - d_c[c] + 1e-9)
            for t, w in vectors[d].items():
                odds += w * (log(n_tc[t, c] + ALPHA) - log(n_c[c] + av))
                odds -= w * (log(max(n_t[t] - n_tc[t, c], 0) + ALPHA) - log(total - n_c[c] + av))
            found[d, c] = 1 / (1 + exp(-odds))
    return found, max(1, round(sum(len(labels[d]) for d in train) / len(train)))


def test_scores_equal_hand_computed_and_pairs_are_not_shuffled(spark):
    rng = random.Random(5)  # made-up vectors and categories; some terms occur in held-out documents only
    vectors = {str(d): {f"t{min(rng.randrange(40), rng.randrange(60))}": float(rng.randint(1, 4)) for _ in range(6)} for d in range(1, 121)}
    vectors["10"]["only here"] = 3.0
    labels = {d: set(rng.sample("ABCDEFG", rng.randint(1, 3))) for d in vectors if rng.random() < 0.9}
    entries = [("f", int(d), d, t, w) for d, ts in vectors.items() for t, w in ts.items()] + [("g", 1, "10", "t1", 9.0)]
    predicted = category_classifier(
        spark.createDataFrame(entries, "file string, line_no int, doc_id string, term_id string, weight double"),
        spark.createDataFrame([(d, c) for d, cs in labels.items() for c in cs] * 2, "doc_id string, category string"),
    )
    scores, best = computed_by_hand(vectors, labels)
    expected = {}
    for d in {d for d, _ in scores}:
        ranked = sorted(((-s, c) for (of, c), s in scores.items() if of == d))
        expected |= {(d, c): -s for k, (s, c) in enumerate(ranked) if k < best or -s >= 0.5}
    assert {(r.doc_id, r.category): r.score for r in predicted.collect()} == pytest.approx(expected, rel=1e-9)
    assert len(expected) > 20
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan_text(predicted))
    assert keys and not [k for k in keys if "doc_id" in k or "category" in k]
