"""Exact, near, line and passage deduplication against brute force on small made-up tables."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import xxhash

from tessera.llm import exact_dedup, line_dedup, passage_dedup, simhash

SCHEMA = "doc_id long, text string, component_id string, row string"


def frame(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3)


def test_exact_copies(spark):
    rows = [(1, "Abc É"), (5, "aBC É"), (3, "abc é"), (4, None), (9, ""), (None, "abc É"), (7, "same"), (7, "same"), (None, None)]
    rows += [(100 + i, "hot") for i in range(200)] + [(2, "x" * 300_000)]
    groups = defaultdict(list)

    def folded(text):
        return (text or "").encode().lower()

    for i, t in rows:
        groups[folded(t)].append(i)
    got = exact_dedup.exact_duplicates(frame(spark, rows)).collect()
    expected = Counter()
    for t, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, keep, len(ids), hashlib.sha256(t).hexdigest()] += 1
    assert Counter((r.id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert Counter(r.text_sha256 for r in got if r.kept) == {hashlib.sha256(t).hexdigest(): 1 for t in groups}
    assert exact_dedup.exact_duplicates(frame(spark, [])).count() == 0


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(500)]
    rows = [(None, "lonely words without an id"), (900, None), (901, " \n"), (902, "One two"), (903, "one  TWO")]
    for i in range(60):
        text = [rng.choice(words) for _ in range(300)]
        rows.append((i * 3, " ".join(text)))
        text[rng.randrange(300)] = "changed"
        rows.append((i * 3 + 1, " ".join(text)))
    prints = [slow_fingerprint(t) for _, t in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                label = [label[b] if x == label[a] else x for x in label]
    smallest = {x: min((i for (i, _), y in zip(rows, label) if x == y and i is not None), default=None) for x in label}
    got = simhash.simhash_groups(frame(spark, rows)).collect()
    assert Counter((r.id, r.fingerprint, r.component_id) for r in got) == Counter(
        (i, f"{p:016x}", smallest[x]) for (i, _), p, x in zip(rows, prints, label)
    )
    assert len(set(label)) < len(rows) - 10
    assert simhash.simhash_groups(frame(spark, [])).count() == 0


def test_vantage_points_lose_no_link():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 800, dtype=np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 800, dtype=np.uint64) for _ in range(3)]
    tight = np.uint64(99) ^ np.uint64(1) << np.arange(64, dtype=np.uint64)
    points = np.unique(np.concatenate([centres, centres ^ flips[0], centres ^ flips[0] ^ flips[1] ^ flips[2], tight]))
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= 2)
    expected = simhash._grouped(len(points), near[:, 0], near[:, 1])
    number = {p: k for k, p in enumerate(points.tolist())}
    a, b, dealt = [], [], set()
    for _, shard in simhash.deal(simhash.grow(points[::3], 4), points, 2):
        dealt |= set(shard.tolist())
        left, right = simhash.near_links(shard, 2)
        a += [number[p] for p in shard[left].tolist()]
        b += [number[p] for p in shard[right].tolist()]
    assert dealt == set(points.tolist())
    assert (simhash._grouped(len(points), np.array(a), np.array(b)) == expected).all()


def largest_copied_block(rows, doc, size):
    """The largest of ``size``, twice ``size`` ... lines that ``doc`` has from an earlier place in one piece."""
    largest = 0
    while True:
        seen, found = set(), False
        for i, text in rows:
            lines = (text or "").split("\n")
            for k in range(len(lines) - size + 1):
                found |= i == doc and tuple(lines[k : k + size]) in seen
                seen.add(tuple(lines[k : k + size]))
        if not found:
            return largest
        largest, size = size, 2 * size


def test_repeated_lines(spark):
    rng = random.Random(8)
    rows = [(i, "\n".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    rows += [(500, None), (501, ""), (502, "\n\n\n\n"), (503, "\n\n\n\n"), (504, "z" * 100_000)]
    for size in (1, 2, 3, 5):
        seen, expected = set(), {}
        for i, text in rows:
            lines = (text or "").split("\n")
            gone = set()
            for k in range(len(lines) - size + 1):
                run = tuple(lines[k : k + size])
                if run in seen:
                    gone |= set(range(k, k + size))
                seen.add(run)
            expected[i] = len(lines), len(gone), "\n".join(x for k, x in enumerate(lines) if k not in gone)
        got = line_dedup.drop_repeated_lines(frame(spark, rows), min_lines=size).collect()
        assert {r.id: (r.n_lines, r.n_removed, r.text) for r in got} == expected
        for r in got:
            assert r.copied_block == largest_copied_block(rows, r.id, size)
    repeated = line_dedup.drop_repeated_lines(frame(spark, [(1, "a\nb"), (1, "a\nb"), (None, "a\nb")])).collect()
    assert sorted(r.n_removed for r in repeated) == [0, 2, 2]
    assert sorted(r.copied_block for r in repeated) == [0, 2, 2]
    assert line_dedup.drop_repeated_lines(frame(spark, [])).count() == 0


def test_long_copied_blocks(spark):
    """Made-up documents that share 100 lines in one piece, or only lines here and there."""
    block = [f"line {k}" for k in range(100)]
    rows = [(1, "\n".join(block)), (2, "\n".join(["own", *block, "end"])), (3, "\n".join(x for line in block for x in (line, f"new {line}")))]
    got = {r.id: (r.n_removed, r.text, r.copied_block) for r in line_dedup.drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: (0, rows[0][1], 0), 2: (100, "own\nend", 64), 3: (100, "\n".join(f"new {line}" for line in block), 1)}


def test_single_repeated_lines(spark):
    rng = random.Random(5)
    rows = [(1, "Share this page"), (2, "one\nShare this page\ntwo"), (3, "Share this page"), (4, "a\n\nb"), (5, "c\n\nd"), (6, "e\n\nb"), (7, ""), (8, " ")]
    rows += [(i, "\n".join(rng.choice(["", " ", "\u00a0", *"abcdefgh", f"own {i}"]) for _ in range(rng.randrange(1, 9)))) for i in range(10, 90)]
    seen, expected = set(), {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        for k in range(len(lines)):
            for run in [lines[k : k + n] for n in (1, 2) if k + n <= len(lines)]:
                if tuple(run) in seen and (len(run) > 1 or run[0].strip()):
                    gone |= set(range(k, k + len(run)))
                seen.add(tuple(run))
        expected[i] = len(lines), len(gone), "\n".join(x for k, x in enumerate(lines) if k not in gone)
    got = {r.id: (r.n_lines, r.n_removed, r.text) for r in line_dedup.drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == expected
    assert got[2] == (3, 1, "one\ntwo") and got[3] == (1, 1, "") and got[5][1] == 0 and got[6] == (3, 2, "e")


def test_repeated_passages(spark):
    rng = random.Random(4)
    pool = [[rng.choice("abcdefghij") * rng.randrange(1, 3) for _ in range(rng.randrange(5, 40))] for _ in range(12)]
    rows = []
    for i in range(80):
        words = [w for _ in range(rng.randrange(0, 5)) for w in rng.choice(pool)]
        if words and rng.random() < 0.5:
            words[rng.randrange(len(words))] = "new"
        rows.append((i // 2 if i > 70 else i, " \t".join(words)))
    rows += [(None, rows[0][1]), (200, None), (201, "a " * 400), (202, "a\n" * 300)]
    window, first = 12, {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - window + 1 if i is not None else 0):
            run = tuple(words[k : k + window])
            first[run] = min(i, first.get(run, i))
    expected = Counter()
    for i, text in rows:
        words, gone = (text or "").split(), set()
        for k in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[k : k + window])] < i:
                gone |= set(range(k, k + window))
        expected[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    got = passage_dedup.drop_repeated_passages(frame(spark, rows), window=window).collect()
    assert Counter((r.id, r.n_words, r.n_removed, r.text) for r in got) == expected
    assert sum(r.n_removed for r in got) > 500
    assert passage_dedup.drop_repeated_passages(frame(spark, [])).count() == 0


def test_passages_do_not_depend_on_splits(spark, tmp_path):
    """The cluster may grow between the reads of a table, which then is split among tasks in another way."""
    rng = random.Random(12)
    shared = " ".join(f"w{k}" for k in range(60))
    rows = [(k, f"{k} {shared if k % 3 else ''} " + " ".join(f"{k}-{rng.random()}" for _ in range(99))) for k in range(600)]
    frame(spark, rows).write.option("parquet.block.size", 20_000).parquet(f"{tmp_path}/docs")
    settings = {"spark.sql.files.openCostInBytes": "1", "spark.sql.leafNodeDefaultParallelism": "2"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        docs = spark.read.parquet(f"{tmp_path}/docs")
        cut = passage_dedup.drop_repeated_passages(docs)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "32")
        assert {r.id: r.n_removed for r in cut.collect()} == {k: 60 if k % 3 and k > 1 else 0 for k in range(600)}
    finally:
        for name in settings:
            spark.conf.unset(name)
