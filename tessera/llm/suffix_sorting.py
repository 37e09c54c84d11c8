"""Suffix arrays in linear time, by grouping.

Suffixes are grouped by their Lyndon prefix: the longest beginning that is
smaller than all of its own proper ends.  Groups are completed from the highest
to the lowest.  A finished group moves the suffixes right before its members,
those at their previous smaller place, up into new groups, as their Lyndon
prefixes grow by the finished one.  Afterwards every suffix, taken in order,
places those whose Lyndon prefix ends where it starts; nothing is renamed or
sorted again (after Baier, 2016).
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from itertools import accumulate


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of all suffixes of ``symbols`` in ascending order."""
    waiting = -2  # a place without a pointer yet
    size = len(symbols)
    letters = max(symbols, default=-1) + 1
    # arrays, as lists would keep an object for each number
    sizes = array("q", [0]) * letters
    for symbol in symbols:
        sizes[symbol] += 1
    first = array("q", accumulate(sizes, initial=0))
    by_symbol = array("q", sorted(range(size), key=symbols.__getitem__))
    moved: dict[int, list[int]] = {}  # members of unfinished groups that are not those of a symbol
    group = array("q", symbols)
    below = array("q", range(-1, letters - 1))
    above = array("q", range(1, letters + 1))
    smaller = array("q", [waiting]) * size
    finished = array("q")

    current = letters - 1
    while current >= 0:
        members = by_symbol[first[current] : first[current + 1]] if current < letters else moved.pop(current)
        here = sorted(i for i in members if group[i] == current)
        children: dict[int, int] = {}
        for i in here:
            before = i - 1
            while before >= 0 and smaller[before] != waiting:
                before = smaller[before]
            smaller[i] = before
            children[before] = children.get(before, 0) + 1
        children.pop(-1, None)
        grown: dict[tuple[int, int], list[int]] = defaultdict(list)
        for parent, times in children.items():
            grown[times, group[parent]].append(parent)
        for times, old in sorted(grown, reverse=True):  # the more often, the higher above the old group
            new = len(sizes)
            sizes.append(0)
            moved[new] = grown[times, old]
            for parent in moved[new]:
                group[parent] = new
            higher = above[old]
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
        finished.append(current)
        sizes[current] = len(here)
        current = below[current]

    free, total = array("q", [0]) * len(sizes), 0
    for done in reversed(finished):
        free[done] = total
        total += sizes[done]
    order, placed = array("q", [size]) * size, bytearray(size)
    for rank in range(-1, size):
        i = (order[rank] if rank >= 0 else size) - 1
        while i >= 0 and not placed[i]:
            order[free[group[i]]] = i
            free[group[i]] += 1
            placed[i] = 1
            i = smaller[i]
    return order.tolist()
