"""Probability of a word under a unigram model of subword pieces, over all its segmentations.

The segmentations of a word are the paths through a lattice whose edges are
pieces. A forward recursion in log space adds up the probabilities of all
paths; with a backward recursion it gives the expected number of uses of
every piece. Words of one length are handled together as columns of a matrix.

Pieces come from an existing vocabulary. A piece may stand at the end of a
word or before it, never both, so the pieces also say where a word ends and the
probabilities of all words add up to one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np

_BASE, _LAST, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x5851F42D4C957F2D), np.uint64(0x9E3779B97F4A7C15)
_FLAG_BITS = np.uint64(64 - 22)
#: Positions of a word whose edges are held at once, so that a word may be of any length.
BLOCK = 2048


def read_pieces(path: str) -> list[tuple[bytes, bool]]:
    """``(bytes, ends a word)`` of every piece of a byte-level vocabulary with word ends, in its order."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    # Such files write each byte as one printable character: those that are printable in Latin-1 as themselves, the rest from U+0100 on.
    plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    suffix = model["model"]["end_of_word_suffix"]
    special = {token["content"] for token in model["added_tokens"]}
    names = sorted(model["model"]["vocab"].items(), key=lambda item: item[1])
    return [(bytes(map(byte_of.__getitem__, name.removesuffix(suffix))), name.endswith(suffix)) for name, _ in names if name not in special]


def _log_sum(terms: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of exponentials down the second axis; minus infinity where there is nothing to add."""
    top = terms.max(1)
    top[np.isneginf(top)] = 0
    with np.errstate(divide="ignore"):
        return top + np.log(np.exp(terms - top[:, None]).sum(1))


class Lattice:
    """The edges that a vocabulary of pieces gives in any word."""

    def __init__(self, pieces: list[tuple[bytes, bool]]):
        keys = np.array([self._key(piece, last) for piece, last in pieces], np.uint64)
        self.numbers = np.argsort(keys).astype(np.int32)
        self.keys, self.n_pieces = keys[self.numbers], len(pieces)
        self.longest = max(len(piece) for piece, _ in pieces)
        self.flags = np.zeros(1 << 22, bool)
        self.flags[keys >> _FLAG_BITS] = True

    @staticmethod
    def _key(piece: bytes, last: bool) -> int:
        code = 0
        for byte in piece:
            code = code * int(_BASE) + byte + 1
        return (code + last * int(_LAST)) * int(_SPREAD) & 0xFFFFFFFFFFFFFFFF

    def edges(self, words: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Piece numbers ``[end, length - 1, word]`` for pieces that end at the bytes ``start`` to ``stop``; -1 for none.

        ``words`` has a row for each byte position and a column for each word.
        """
        first = max(0, start - self.longest + 1)
        codes = np.zeros((stop - first + 1, words.shape[1]), np.uint64)
        for at in range(first, stop):
            codes[at - first + 1] = codes[at - first] * _BASE + words[at] + np.uint64(1)
        found = np.full((stop - start, min(self.longest, stop), words.shape[1]), -1, np.int32)
        power = np.ones(1, np.uint64)
        for length in range(1, found.shape[1] + 1):
            power = power * _BASE
            low = max(start, length - 1)  # the first end that such a piece can have
            ends = np.arange(low, stop) - first + 1
            keys = codes[ends] - codes[ends - length] * power
            if stop == len(words):
                keys[-1] += _LAST
            keys *= _SPREAD
            likely = np.nonzero(self.flags[keys >> _FLAG_BITS])
            keys = keys[likely]
            at = np.minimum(np.searchsorted(self.keys, keys), self.n_pieces - 1)
            found[low - start:, length - 1][likely] = np.where(self.keys[at] == keys, self.numbers[at], -1)
        return found

    def forward(self, words: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
        """Log probability ``[model, position, word]`` of reaching each position; the last is that of the whole word.

        ``log_weights`` has a row of piece weights for each model.
        """
        weights = np.pad(log_weights, ((0, 0), (0, 1)), constant_values=-np.inf)
        reached = np.full((len(weights), len(words) + 1, words.shape[1]), -np.inf)
        reached[:, 0] = 0
        for start in range(0, len(words), BLOCK):
            stop = min(start + BLOCK, len(words))
            steps = weights[:, self.edges(words, start, stop)]
            for end in range(start + 1, stop + 1):
                n = min(end, steps.shape[2])
                reached[:, end] = _log_sum(steps[:, end - start - 1, :n] + reached[:, end - n:end][:, ::-1])
        return reached

    def add_uses(self, words: np.ndarray, log_weights: np.ndarray, uses: np.ndarray) -> None:
        """Add to ``uses`` how often each piece is expected in ``words`` under one model."""
        weights = np.append(log_weights, -np.inf)
        reached = self.forward(words, log_weights[None])[0]
        total = reached[-1]
        left = np.full_like(reached, -np.inf)  # log probability of the rest of the word from each position on
        left[-1] = 0
        for start in reversed(range(0, len(words), BLOCK)):
            stop = min(start + BLOCK, len(words))
            edges = self.edges(words, start, stop)
            steps = weights[edges]
            for end in range(stop, start, -1):
                n = min(end, steps.shape[1])
                through = steps[end - start - 1, :n] + left[end]
                left[end - n:end] = np.logaddexp(left[end - n:end], through[::-1])
                steps[end - start - 1, :n] = through + reached[end - n:end][::-1] - total
            used = edges >= 0
            uses += np.bincount(edges[used], np.exp(steps[used]), len(uses))


def same_length(starts: np.ndarray, lengths: np.ndarray, data: np.ndarray, cells: int = 400_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, matrix)`` for words of one length at a time: their row numbers, and their bytes as columns.

    Word ``i`` is ``data[starts[i]:starts[i] + lengths[i]]``; matrices stay small enough for about ``cells`` edges.
    """
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for rows in np.split(order, cuts):
        if not len(rows) or not lengths[rows[0]]:
            continue
        n = int(lengths[rows[0]])
        step = max(1, cells // (min(n, BLOCK) * min(n, 32)))
        for at in range(0, len(rows), step):
            part = rows[at:at + step]
            yield part, data[starts[part] + np.arange(n)[:, None]]
