"""Language identification, language model, decontamination and URL rules on small made-up tables."""

import math
import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import tables
from tessera.llm import decontamination, language_id, language_model, url_rules


def test_held_out_languages(spark):
    docs = spark.read.parquet(f"{tables('odd')}/documents.parquet").withColumn("score", F.lit("x"))
    held_out = F.crc32(F.col("text")) % 3 == 0
    model = language_id.learn_languages(docs.where(~held_out))
    found = docs.where(held_out & F.col("lang").isNotNull()).select("lang", language_id.identify(docs, model).alias("f")).collect()
    assert len(found) > 200
    assert sum(r.lang == r.f.lang for r in found) > 0.99 * len(found)


def test_texts_without_a_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 + 3", None), (5, "", "de"), (6, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs)
    got = {r.doc_id: r.f for r in docs.select("doc_id", language_id.identify(docs, model).alias("f")).collect()}
    assert [got[k].lang for k in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert got[6].lang in ("en", "de") and 0 <= got[6].score <= 1
    nothing = language_id.learn_languages(docs.limit(0))
    assert {r.f.lang for r in docs.select(language_id.identify(docs, nothing).alias("f")).collect()} == {"und"}


def test_more_languages_than_one_mask_holds():
    rng = np.random.default_rng(2)
    known = {f"l{k}": rng.integers(0, 2**32, 50, dtype=np.uint32) for k in range(70)}
    text = b"only the last language knows this"
    known["l69"] = np.concatenate(list(language_id.grams(text)))
    shares = language_id.LanguageFilter.of(known, 14).shares(text)
    assert shares.argmax() == 69 and shares[69] == 1


def test_base_scores_and_pairs(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART", 100)
    rng = random.Random(1)
    texts = [" ".join(rng.choice("aBcdefgh") for _ in range(rng.randrange(30))) for _ in range(50)]
    texts += ["New words here", None, "", "phrase that all repeat"] + ["phrase that all repeat"] * 20
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string").repartition(3)
    train = docs.where("doc_id < 40 or doc_id > 53")
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i < 40 or i > 53 for w in t)
    pairs = Counter(p for i, t in enumerate(tokens) if i < 40 or i > 53 for p in zip([None, *t], t))
    total, mass = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for share in (5e-7, 0.05, 0.5):  # all words common; most looked up by the join; all looked up
        model = language_model.learn_language_model(train, min_share=share)
        got = {r.id: r for r in language_model.score_texts(docs, model).collect()}
        assert len(got) == len(texts)
        for i, t in enumerate(tokens):
            assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 0.5) / mass) for w in t), rel_tol=1e-9)
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
            assert got[i].score <= 0
            exact = sum(math.log10(0.95 * (counts[w] + 0.5) / mass + 0.05 * pairs[b, w] / max(1, counts[b])) for b, w in zip([None, *t], t))
            # common pairs are counted in powers of two; with the largest share there are none
            assert math.isclose(got[i].score, exact, rel_tol=1e-6 if share == 0.5 else 0.1)
        assert got[53].score > got[53].base_score + 1
    empty = language_model.learn_language_model(docs.limit(0))
    assert language_model.score_texts(docs, empty).where("n_known = 0 and base_score = 0 or n_tokens > 1").count() == len(texts)


def test_filter_counts_within_a_power_of_two():
    keys = np.arange(20_000) * 7919
    counts = np.random.default_rng(0).integers(3, 5000, len(keys))
    held = language_model.CountFilter(keys, counts, 3)
    ratio = held.counts(keys) / counts
    assert (ratio >= 0.7).all() and (ratio <= 1.5).mean() > 0.9
    assert (held.counts(keys + 1) > 0).mean() < 0.1


def test_benchmark_items(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(3000)]
    items = [(k, " ".join(rng.sample(words, 30))) for k in range(20)] + [(50, None), (51, "too short"), (None, "")]
    half = items[3][1].split()
    docs = [
        (1, "before it, " + items[0][1].upper() + " and after"),
        (2, " ".join([*half[15:], "filler", *half[:15]])),  # reordered
        (3, " ".join(half[:15])),  # half of an item
        (4, " ".join(rng.sample(words, 500))),
        (5, None), (6, ""), (None, items[7][1] + " . " + items[8][1]), (1, items[0][1]),
        (8, " ".join(x for w in items[9][1].split() for x in (w, "between"))),  # no run of words
    ]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 25, 1000):
        hits = decontamination.contaminated(frame, bench, block_bytes=block).collect()
        assert Counter((h.id, h.item_id) for h in hits) == {(1, 0): 2, (2, 3): 1, (None, 7): 1, (None, 8): 1}
        assert all(h.coverage == 1 for h in hits)
    assert decontamination.contaminated(frame, bench.limit(0)).count() == 0


def test_tiles_do_not_overlap():
    item, doc = np.array([1, 2, 3, 4, 5, 6, 7, 8]), np.array([4, 5, 6, 7, 8, 9, 1, 2, 3, 4, 5, 9])
    starts = [(i, j) for i in range(7) for j in range(11) if (item[i : i + 2] == doc[j : j + 2]).all()]
    assert decontamination.tiles(item, doc, starts, 2) == [(0, 6, 5), (5, 2, 3)]


def covered_by_tiles(item, doc, shortest):
    """Share of ``item`` that greedy tiling covers, by looking at all pairs of places for each tile."""
    item, doc, covered = list(item), list(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] is not None and item[i + n] == doc[j + n]:
                    n += 1
                best = min(best, (-n, i, j))
        n, i, j = best
        if -n < shortest:
            return covered / len(item)
        covered -= n
        item[i : i - n], doc[j : j - n] = [None] * -n, [0] * -n


def test_benchmark_items_against_brute_force(spark):
    rng = random.Random(3)
    items = [(k, [rng.choice("abc"[: 1 + k % 3]) for _ in range(rng.randrange(5, 20))]) for k in range(12)]
    docs = [(k, [rng.choice("abcd"[: 1 + k % 4]) for _ in range(rng.randrange(0, 40))]) for k in range(40)]
    expected = {(d, k): c for d, doc in docs for k, item in items if (c := covered_by_tiles(item, doc, 3)) >= 0.7}
    frames = [spark.createDataFrame([(k, " ".join(words)) for k, words in rows], f"{name} long, text string") for rows, name in [(docs, "doc_id"), (items, "item_id")]]
    hits = decontamination.contaminated(*frames, shortest=3, min_coverage=0.7).collect()
    assert {(h.id, h.item_id): h.coverage for h in hits} == expected
    assert 50 < len(expected) < 400


def test_repeated_words_take_no_long_time():
    index = decontamination.BenchmarkIndex([(1, "a " * 800), (2, "a b " * 400 + "c d e f g"), (3, "x " * 900)], 5)
    start = time.monotonic()
    assert [k for k, _ in index.search(b"a " * 100_000, 0.8)] == [1]
    assert [k for k, _ in index.search(b"a b " * 50_000, 0.8)] == [2]
    assert time.monotonic() - start < 30


def test_url_rules_against_brute_force(spark):
    rng = random.Random(9)
    labels, parts = ["a", "b", "com", "a-b", ""], ["", "x", "x/y", "x/yz", "é"]
    rules = list({(".".join(rng.choices(labels[:4], k=rng.randrange(1, 4))), "/" + rng.choice(parts)): rng.choice(["allow", "block"]) for _ in range(40)}.items())
    urls = [f"http://{'.'.join(rng.choices(labels, k=rng.randrange(1, 5))).upper()}/{rng.choice(parts)}{rng.choice(['', '/z', '?x', '#f'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "a://b", "x://a?b://c/", "http://com/x"] + ["http://a.com/x"] * 50
    pages = spark.createDataFrame([(i, u, "x", 0) for i, u in enumerate(urls)], "page_id long, url string, rule string, level int")
    table = spark.createDataFrame([(h, p, v) for (h, p), v in rules], "host string, path string, verdict string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, table).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h.split(".")), len(p), h + p, v) for (h, p), v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        *_, rule, verdict = max(fits, default=(None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), url
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_pages_with_a_column_named_like_an_inner_one(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "kept"), (2, None, None)], "page_id long, url string, best string")
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.best, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {1: ("kept", "org/", "block"), 2: (None, None, "allow")}
