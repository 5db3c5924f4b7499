"""Linear-time suffix sorting by grouping.

Suffixes are first grouped by their longest Lyndon prefix. Groups are worked off in descending
order: each suffix of a group points to the nearest earlier suffix of a lower group, and the
suffixes pointed to move up behind the rest of their group, the more pointers the higher. In a
second pass over the finished groups every sorted suffix places the ones before it, following
the same pointers. No symbol is ever renamed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``symbols`` in ascending order.

    The last symbol must be smaller than every other one.
    """
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, end = [0] * n, [0] * n, [0] * (n + 1)
    start = 0
    for at, suffix in enumerate(order):
        if symbols[suffix] != symbols[order[start]]:
            start = at
        place[suffix], group[suffix], end[start] = at, start, at + 1

    smaller = [-1] * n
    high = n
    while high:
        low = group[order[high - 1]]
        pointed: Counter[int] = Counter()
        for suffix in sorted(order[low:high]):
            before = suffix - 1
            while before >= 0 and group[before] >= low:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                pointed[before] += 1
        moves = defaultdict(list)
        for suffix, times in pointed.items():
            moves[times, group[suffix]].append(suffix)
        for (_, old), suffixes in sorted(moves.items(), reverse=True):
            last = new = end[old]
            for suffix in suffixes:
                new -= 1
                other, at = order[new], place[suffix]
                order[at], order[new] = other, suffix
                place[other], place[suffix] = at, new
            for suffix in suffixes:
                group[suffix] = new
            end[old] = new
            end[new] = last
        high = low

    result, placed = [-1] * n, [False] * n
    free = list(range(n))
    result[0], placed[n - 1] = n - 1, True
    for at in range(n):
        suffix = result[at] - 1
        while suffix >= 0 and not placed[suffix]:
            slot = group[suffix]
            result[free[slot]] = suffix
            free[slot] += 1
            placed[suffix] = True
            suffix = smaller[suffix]
    return result
