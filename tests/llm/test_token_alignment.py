"""Token alignment against a plain search over byte positions; all texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import token_alignment
from tessera.llm.tokens import read_vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]


def sources():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return read_vocabulary(os.path.join(FOLDER, "byte_bpe_50k.json")), file.read()


def texts():
    rng = random.Random(6)
    some = [None, "", " ", "  two  spaces ", "a", "Überraschung, naïve café", "東京都は日本の首都です。", "emoji 👩‍🚀 here", "under▁score", "<|endoftext|> and <s>"]
    some += ["a" * 3000, "ab" * 700 + "é", "1234567890" * 30, "line\nbreak\r\n\ttab", " odd space", "same words again", "same words again"]
    return some + ["".join(rng.choice(["the ", "token", "izer", "é", "12", ", ", "\n", "Straße ", "▁" if k % 9 == 0 else "x"]) for _ in range(40)) for k in range(40)]


def slow_tokens(text, plain, pieces):
    """``(id, start, end)`` of both sides' tokens."""
    if not text:
        return [], []
    whole = (" " + text).encode()
    byte_of = {c: bytes([b]) for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], [*map(chr, range(33, 127)), *map(chr, range(161, 173)), *map(chr, range(174, 256))])}
    byte_of |= {chr(256 + k): bytes([b]) for k, b in enumerate([*range(33), *range(127, 161), 173])}
    sides = []
    for ids, name in (
        (plain.encode(" " + text, add_special_tokens=False).ids, lambda i: b"".join(map(byte_of.__getitem__, plain.id_to_token(i)))),
        (pieces.encode(text), lambda i: bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()),
    ):
        at, tokens = 0, []
        for i in ids:
            tokens.append((i, at, at + len(name(i))))
            at = tokens[-1][2]
        if b"".join(map(name, ids)) != whole:
            return [], []
        sides.append(tokens)
    return sides


def slow_groups(a, b):
    ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
    return [([i for i, _, e in a if low < e <= high], [i for i, _, e in b if low < e <= high]) for low, high in zip([0, *ends], ends)]


def test_alignment(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 6)
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    rows = [(k if k % 7 else None, text, k) for k, text in enumerate(texts())]
    sides = [slow_tokens(text, plain, pieces) for _, text, _ in rows]
    groups = [slow_groups(a, b) for a, b in sides]
    links = [Counter((i, j) for left, right in some for i in left for j in right) for some in groups]
    counts = Counter(pair for some in links for pair in some)
    highest = {i: max(n for (a, _), n in counts.items() if a == i) for i, _ in counts}
    expected = Counter()
    for (i, _, _), (a, b), some, linked in zip(rows, sides, groups, links, strict=True):
        best = sum(n for pair, n in linked.items() if counts[pair] == highest[pair[0]])
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in some)
        digest = hashlib.sha256(written.encode()).hexdigest() if a else ""
        expected[i, len(a), len(b), len(some), linked.total(), best, sum(n * counts[pair] for pair, n in linked.items()), digest] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair long").repartition(3)
    for share in (5e-7, 2e-3, 1.0):  # all, some and no pairs are broadcast
        assert Counter(map(tuple, token_alignment.alignment_statistics(docs, *sources(), min_share=share).collect())) == expected
    assert token_alignment.alignment_statistics(docs.where("false"), *sources()).count() == 0

    found = Counter()
    for r in token_alignment.aligned_tokens(docs, *sources()).collect():
        found[r.id, tuple((t.id, t.start) for t in r.first), tuple((t.id, t.start) for t in r.second), tuple(map(tuple, r.overlaps))] += 1
    assert found == Counter(
        (i, tuple(t[:2] for t in a), tuple(t[:2] for t in b), tuple((x, y) for x, s in enumerate(a) for y, t in enumerate(b) if s[1] < t[2] and t[1] < s[2]))
        for (i, _, _), (a, b) in zip(rows, sides)
    )
