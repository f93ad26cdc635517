"""Indexes over a shard of text pieces that find windows which also start earlier.

The FM-index reads a window as ``PARTS`` blocks of equal length and treats a block as one
symbol.  From every unit of a piece a string of such symbols starts; the strings of one
piece that are a block apart are suffixes of each other.  This keeps searches short while
every window start stays searchable.  The array of longest previous factors is exact to the
unit.
"""

from __future__ import annotations

import numpy as np

from attrition.llm.sequences import run_hasher, run_hashes

PARTS = 4


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Dense ranks from 0."""
    order = np.argsort(keys)
    ordered = keys[order]
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return out


class Wavelet:
    """Wavelet matrix over small integers: rank queries from one bit vector per binary digit."""

    def __init__(self, values: np.ndarray, size: int):
        self.levels = max(1, int(size - 1).bit_length())
        self.words, self.before, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bits = (values >> level & 1).astype(bool)
            packed = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
            raw = np.packbits(bits, bitorder="little")
            packed.view(np.uint8)[: len(raw)] = raw
            self.words.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(len(bits) - int(np.count_nonzero(bits)))
            values = np.concatenate([values[~bits], values[bits]])

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[level][word] + np.bitwise_count(self.words[level][word] & mask)

    def ranks(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol occurs before ``low`` and before ``high``."""
        start = np.zeros_like(low)
        for i, level in enumerate(reversed(range(self.levels))):
            one = (symbols >> level & 1).astype(bool)
            moved = [self._ones(i, x) for x in (start, low, high)]
            start, low, high = (np.where(one, self.zeros[i] + ones, x - ones) for x, ones in zip((start, low, high), moved, strict=True))
        return low - start, high - start


def earlier_by_fm_index(codes: np.ndarray, offsets: np.ndarray, begin_of: np.ndarray, window: int) -> np.ndarray:
    """Backward search of every window in an FM-index of all pieces.

    The search extends a match to the left block by block and goes on only while the match
    also occurs elsewhere; the number of blocks matched is the window's matching statistic.
    A window that matches in full lies in an interval of the suffix order with all its
    copies, and is covered if one of them starts earlier.
    """
    step, lengths = window // PARTS, np.diff(offsets)
    pieces = len(lengths)
    piece = np.repeat(np.arange(pieces), lengths + 1)  # one more place per piece, for its end
    begin = offsets[:-1] + np.arange(pieces)
    place = np.arange(len(piece)) - begin[piece]
    n = lengths[piece]
    full = place + step <= n
    source = offsets[:-1][piece] + place
    symbol = np.zeros(len(piece), dtype=np.int64)  # 0 ends a string
    symbol[full] = _ranks(run_hashes(codes, source[full], source[full] + step)) + 1
    size = int(symbol.max(initial=0)) + 1

    rank, depth = symbol, step
    while depth < lengths.max(initial=0) + step:
        after = np.zeros_like(rank)
        has = np.flatnonzero(place + depth <= n)
        after[has] = rank[has + depth]
        rank = _ranks(rank << 32 | after)
        depth *= 2
    suffixes = np.sort(rank << 32 | np.arange(len(rank))) & 0xFFFFFFFF

    previous = np.where(place[suffixes] >= step, symbol[suffixes - step], 0)
    index = Wavelet(previous, size)
    first = np.searchsorted(symbol[suffixes], np.arange(size + 1))

    asked = np.flatnonzero(place + window <= n)
    last = symbol[asked + window - step]
    low, high = first[last], first[last + 1]
    for part in range(PARTS - 2, -1, -1):
        more = high - low > 1
        asked, low, high = asked[more], low[more], high[more]
        wanted = symbol[asked + part * step]
        low, high = (first[wanted] + x for x in index.ranks(wanted, low, high))
    more = high - low > 1
    asked, low, high = asked[more], low[more], high[more]

    covered = np.zeros(len(codes), dtype=bool)
    if len(asked):
        start = begin_of[piece[suffixes]] + place[suffixes]
        kinds, back = np.unique(low, return_inverse=True)
        ends = np.zeros(len(kinds), dtype=np.int64)
        ends[back] = high
        bounds = np.column_stack([kinds, ends]).ravel()
        least = np.minimum.reduceat(np.append(start, np.iinfo(np.int64).max), bounds)[::2]
        covered[source[asked]] = begin_of[piece[asked]] + place[asked] > least[back]
    return covered


def previous_smaller(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each place the nearest earlier place of its group with a smaller value, or -1.

    Each place jumps along the pointers of those it passes; all that lies between a place
    and its pointer is never smaller, so a jump skips nothing.
    """
    n = len(values)
    pointer = np.arange(-1, n - 1)
    pointer[:1] = -1
    open_ = np.arange(1, n)
    while len(open_):
        at = pointer[open_]
        inside = (at >= 0) & (group[at] == group[open_])
        pointer[open_[~inside]] = -1
        open_, at = open_[inside], at[inside]
        larger = values[at] >= values[open_]
        open_, at = open_[larger], at[larger]
        pointer[open_] = pointer[at]
    return pointer


def suffix_ranks(codes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Ranks from 1 of the suffixes that start at each place and are ``left`` long; equal suffixes have equal ranks.

    Prefixes are doubled.  They are ranked anew only when two of them no longer fit one number.
    """
    rank, depth = _ranks(codes) + 1, 1
    bits = int(rank.max(initial=0)).bit_length()
    while depth < left.max(initial=0):
        if 2 * bits > 62:
            rank = _ranks(rank) + 1
            bits = int(rank.max()).bit_length()
        longer = np.flatnonzero(left > depth)
        after = np.zeros_like(rank)
        after[longer] = rank[longer + depth]
        rank = rank << bits | after
        depth, bits = 2 * depth, 2 * bits
    return _ranks(rank) + 1


def previous_factors(codes: np.ndarray, offsets: np.ndarray, begin_of: np.ndarray, window: int) -> np.ndarray:
    """Longest previous factors: how many units from each place on also stand from an earlier place on; 0 if fewer than ``window``.

    The suffixes are put in order, and the longest earlier match of each is with the nearest
    suffix before or after it that starts earlier.  Suffixes whose first window occurs once
    have no factor that long and stay out.  The others are ordered by their first window, then
    by what follows it, so those that share the most stand side by side.
    """
    lengths = np.diff(offsets)
    piece = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(codes)) - offsets[piece]
    left = lengths[piece] - place
    hashes = run_hasher(codes)
    factors = np.zeros(len(codes), dtype=np.int64)

    at = np.flatnonzero(left >= window)
    head = _ranks(hashes(at, at + window))
    again = np.bincount(head)[head] > 1
    at, head = at[again], head[again]
    if not len(at):
        return factors
    asked = np.zeros(len(lengths), dtype=bool)
    asked[piece[at]] = True
    later = np.flatnonzero((place >= window) & asked[piece])
    rest = np.zeros(len(codes) + 1, dtype=np.int64)
    rest[later] = suffix_ranks(codes[later], left[later])
    order = np.argsort(head << 32 | np.where(left[at] > window, rest[at + window], 0))
    suffixes, head = at[order], head[order]

    start = begin_of[piece[suffixes]] + place[suffixes]
    before = previous_smaller(start, head)
    after = previous_smaller(start[::-1], head[::-1])[::-1]
    after = np.where(after < 0, -1, len(start) - 1 - after)
    for nearest in (before, after):
        found = np.flatnonzero(nearest >= 0)
        one, other = suffixes[found], suffixes[nearest[found]]
        most = np.minimum(left[one], left[other])
        length = np.full(len(found), window)
        step = 1 << int(most.max(initial=window) - window).bit_length()
        while step := step // 2:
            fits = np.flatnonzero(length + step <= most)
            a, b = one[fits] + length[fits], other[fits] + length[fits]
            length[fits[hashes(a, a + step) == hashes(b, b + step)]] += step
        factors[one] = np.maximum(factors[one], length)
    return factors


def earlier_by_previous_factor(codes: np.ndarray, offsets: np.ndarray, begin_of: np.ndarray, window: int) -> np.ndarray:
    """A window starts earlier too if the longest previous factor at its start is at least as long."""
    return previous_factors(codes, offsets, begin_of, window) >= window
