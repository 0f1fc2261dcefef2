"""Content-chosen anchors: the few positions at which repeated windows are sure to meet.

A window of ``window`` tokens is represented by the smallest hashed run of
``gram`` tokens inside it (its anchor).  Equal windows have equal anchors at
equal offsets, so a shuffle on the anchor's hash brings every two occurrences
of a repeated window together while it moves one row for many windows.

Each anchor owns the neighbouring windows that chose it.  Together they span
one *piece* of the document, ``[start, stop)`` in tokens; pieces overlap by
``window - 1`` tokens, and two occurrences of an equal piece repeat each other
in full.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
POSITION_BITS = 24
#: Tokens worked on at once; longer documents are cut into overlapping parts.
PART = 1 << 21


class Pieces(NamedTuple):
    """Parallel arrays, one entry for each anchor."""

    part: np.ndarray  # number of the token sequence
    anchor: np.ndarray  # hash of the anchor's tokens, int64
    whole: np.ndarray  # hash of the piece's tokens, int64
    at: np.ndarray  # token at which the anchor starts
    start: np.ndarray
    stop: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, MULTIPLIER, np.uint64)
    down = np.full(n, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class RunHashes:
    """Hashes of any run of tokens, from running sums of a polynomial modulo 2**64."""

    def __init__(self, tokens: np.ndarray):
        up, self.down = _powers(1 << max(16, int(len(tokens)).bit_length()))
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * up[: len(tokens)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.down[start] + (stop - start).astype(np.uint64))

    def grams(self, n: int) -> np.ndarray:
        """Of every run of n tokens."""
        k = len(self.sums) - n
        return mixed((self.sums[n:] - self.sums[:k]) * self.down[:k] + np.uint64(n))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def pieces(tokens: np.ndarray, lengths: np.ndarray, window: int, gram: int) -> Pieces:
    """Anchors and pieces of several token sequences that lie one after another in tokens.

    tokens: 64-bit hashes.  Sequences shorter than the window have no pieces.
    Positions count from the start of each sequence.
    """
    found = []
    ends = np.cumsum(lengths)
    first = 0
    while first < len(lengths):
        begin = int(ends[first] - lengths[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + PART, "right")))
        if lengths[first] > PART:
            for cut in range(0, int(lengths[first]) - window + 1, PART - window + 1):
                n = min(PART, int(lengths[first]) - cut)
                found.append(_of_part(tokens[begin + cut : begin + cut + n], np.array([n]), window, gram, first, cut))
        else:
            found.append(_of_part(tokens[begin : int(ends[last - 1])], lengths[first:last], window, gram, first, 0))
        first = last
    if not found:
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none, none, none, none)
    return Pieces(*(np.concatenate(x) for x in zip(*found, strict=True)))


def _of_part(tokens: np.ndarray, lengths: np.ndarray, window: int, gram: int, first: int, cut: int) -> Pieces:
    none = np.zeros(0, np.int64)
    if len(tokens) < window:
        return Pieces(none, none, none, none, none, none)
    hashes = RunHashes(tokens)
    grams = hashes.grams(gram)
    keep = np.uint64((1 << POSITION_BITS) - 1)
    # The position in the low bits makes the leftmost of equal anchors win.
    ranked = (grams & ~keep) | np.arange(len(grams), dtype=np.uint64)
    chosen = (_sliding_min(ranked, window - gram + 1) & keep).astype(np.int64)
    ends = np.cumsum(lengths)
    begins = ends - lengths
    part = np.repeat(np.arange(len(lengths)), lengths)[: len(chosen)]
    inside = np.flatnonzero(np.arange(len(chosen)) + window <= ends[part])
    if not len(inside):
        return Pieces(none, none, none, none, none, none)
    at, owner = chosen[inside], part[inside]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])])
    start = inside[new]
    stop = inside[np.r_[new[1:] - 1, len(inside) - 1]] + window
    at, owner = at[new], owner[new]
    offset = cut - begins[owner]
    return Pieces(owner + first, grams[at].view(np.int64), hashes.of(start, stop).view(np.int64), at + offset, start + offset, stop + offset)
