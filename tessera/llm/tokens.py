"""Turning documents into token ids, cut into pieces that fit a sequence."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken

END_ID = 0
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Ids of a byte-level BPE vocabulary file (``tokenizer.json``), without its special tokens."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"] for t in stored["added_tokens"]}
    byte_of = _byte_of()
    return {bytes(byte_of[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}


def read_special_tokens(path: str) -> dict[str, int]:
    """Ids of the special tokens of a vocabulary file, by their strings."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


@lru_cache(maxsize=2)
def byte_level_encoding(ranks: tuple, special: tuple = ()) -> tiktoken.Encoding:
    """Encoding by a vocabulary given as pairs of bytes and id, and special tokens as pairs of string and id."""
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=dict(ranks), special_tokens=dict(special))


def encoder(ranks: dict[bytes, int], special: dict[str, int] | None = None) -> Callable[[str], np.ndarray]:
    """Function from a text (null counts as empty) to its ids and one closing ``END_ID``, as little-endian uint32.

    The strings of ``special`` tokens get their ids wherever they stand in a text.
    """
    names = tuple((special or {}).items())
    encoding = byte_level_encoding(tuple(ranks.items()), names)

    def encode(text: str) -> np.ndarray:
        text = text or ""
        # looking for special tokens is slow, and few texts hold any
        ids = encoding.encode(text, allowed_special="all") if any(name in text for name, _ in names) else encoding.encode_ordinary(text)
        return np.array([*ids, END_ID], "<u4")

    return encode


def pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(start, piece)``: whole if it fits, else cut so that only the first piece is shorter than ``capacity``."""
    first = len(ids) % capacity or capacity
    for start, end in zip([0, *range(first, len(ids), capacity)], range(first, len(ids) + 1, capacity), strict=True):
        yield start, ids[start:end]
