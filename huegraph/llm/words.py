"""Words of a text and their hashes, shared by the operators that compare texts.

A word is a run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

import numpy as np
import xxhash

from huegraph.llm.merging import Memo, once_per_worker


def _remembered_codes() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest, 50_000)


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text, in order."""
    words = text.split()
    codes = once_per_worker("word codes", _remembered_codes)
    return np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that every bit depends on all others."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def shingle_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; a shorter text is one run of all its words."""
    width = min(width, len(codes))
    if not width:
        return codes
    n = len(codes) - width + 1
    out = np.full(n, width, np.uint64)
    for at in range(width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + codes[at:at + n])
    return out
