"""Byte-pair merging with a heap over linked symbols, and memos that stay bounded.

Both tokenizers of this package apply the same rule: of all adjacent pairs
that may merge, the one with the lowest rank merges first, the leftmost first
among equals. A heap of candidate pairs and a linked list of live symbols do
that in n log n steps, however long the piece is.
"""

from __future__ import annotations

import gc
from heapq import heapify, heappop, heappush

from pyspark import TaskContext

PAIR_SHIFT = 20
# Links of a short piece, ready to copy.
_AFTER, _BEFORE = list(range(1, 65)), list(range(-1, 63))


def pair_key(left: int, right: int) -> int:
    """One integer for an adjacent pair of symbol ids (ids below 2**20)."""
    return left << PAIR_SHIFT | right


def merge_pairs(symbols: list[int], ranks: dict[int, int], merged: list[int] | range) -> int:
    """Merge ``symbols`` in place; absorbed symbols become -1. Returns the number of merges.

    ``ranks`` maps ``pair_key(left, right)`` to the pair's rank and
    ``merged[rank]`` is the symbol that the pair becomes.
    """
    n, get = len(symbols), ranks.get
    shift = n.bit_length()
    mask = (1 << shift) - 1
    # The entry that stands for the pair that starts at each symbol; older entries in the heap are passed over.
    current = [None if rank is None else rank << shift | at for at, rank in enumerate(
        map(get, [left << PAIR_SHIFT | right for left, right in zip(symbols, symbols[1:])]))]
    heap = [entry for entry in current if entry is not None]
    if not heap:
        return 0
    heapify(heap)
    # A dead symbol closes the list at both ends (index n is also index -1): no pair with it has a rank.
    symbols.append(-1)
    current += None, None
    after, before = (_AFTER[:n + 1], _BEFORE[:n + 1]) if n < len(_AFTER) else (list(range(1, n + 2)), list(range(-1, n)))
    merges = 0
    while heap:
        top = heappop(heap)
        at = top & mask
        if current[at] != top:
            continue  # one of the two has merged otherwise since this pair was queued
        right = after[at]
        symbol = symbols[at] = merged[top >> shift]
        symbols[right] = -1
        current[right] = current[at] = None
        merges += 1
        right = after[at] = after[right]
        before[right] = at
        rank = get(symbol << PAIR_SHIFT | symbols[right])
        if rank is not None:
            entry = current[at] = rank << shift | at
            heappush(heap, entry)
        left = before[at]
        rank = get(symbols[left] << PAIR_SHIFT | symbol)
        if rank is None:
            current[left] = None
        else:
            entry = current[left] = rank << shift | left
            heappush(heap, entry)
    symbols.pop()
    return merges


class Memo(dict):
    """Results of ``make`` by key, at most two generations of ``size`` keys.

    When the younger generation is full the older one is dropped, so memory
    stays bounded while frequent keys survive.
    """

    def __init__(self, make, size: int = 150_000, longest: int = 64):
        super().__init__()
        self.make, self.size, self.longest, self.older = make, size, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


# By key: the task that asked last, and what was made.
_kept: dict[str, tuple[int | None, object]] = {}


def _task() -> int | None:
    context = TaskContext.get()
    return context.taskAttemptId() if context else None


def once_per_worker(key: str, make):
    """What ``make()`` gave when this Python worker first asked for ``key``.

    Workers outlive their tasks, so what only earlier tasks used is dropped before anything new is made.
    """
    task = _task()
    if key not in _kept:
        unused = [other for other, (used_by, _) in _kept.items() if used_by != task]
        for other in unused:
            del _kept[other]
        if unused:
            gc.collect()  # encoders refer to themselves
        _kept[key] = task, make()
    elif _kept[key][0] != task:
        _kept[key] = task, _kept[key][1]
    return _kept[key][1]
