"""Longest previous factors against brute force, on random pieces."""

from __future__ import annotations

import numpy as np
import pytest

from attrition.llm import suffixes
from attrition.llm.sequences import byte_codes


def longest_earlier_matches(pieces, begins, window):
    found = []
    for i, piece in enumerate(pieces):
        for a in range(len(piece)):
            best = 0
            for j, other in enumerate(pieces):
                for b in range(len(other)):
                    if begins[j] + b < begins[i] + a:
                        n = 0
                        while a + n < len(piece) and b + n < len(other) and piece[a + n] == other[b + n]:
                            n += 1
                        best = max(best, n)
            found.append(best if best >= window else 0)
    return found


@pytest.mark.parametrize("letters", [1, 2, 5])
@pytest.mark.parametrize("window", [1, 4, 9])
def test_previous_factors_match_brute_force(letters, window):
    rng = np.random.default_rng(letters * 10 + window)
    common = rng.integers(0, letters, 25)
    pieces = [rng.integers(0, letters, n) for n in (0, 3, 14, 30)]
    pieces += [np.concatenate([common[a:b], rng.integers(0, letters, 3)]) for a, b in ((0, 25), (0, 25), (5, 20), (8, 25), (2, 13))]
    begins = rng.permutation(len(pieces)) << 32
    offsets = np.cumsum([0, *map(len, pieces)])
    found = suffixes.previous_factors(byte_codes(np.concatenate(pieces)), offsets, begins, window)
    assert found.tolist() == longest_earlier_matches(pieces, begins, window)


def test_no_pieces_have_no_factors():
    none = np.zeros(0, dtype=np.uint64)
    assert len(suffixes.previous_factors(none, np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64), 4)) == 0
