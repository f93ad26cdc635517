"""Vectorised token sequences over batches of texts: word hashes, run hashes and minimizers.

A block of texts is one UTF-8 buffer with offsets.  Everything here works on whole
blocks with numpy, so the cost per text is small.  Hashes are 64-bit and depend only on
content, never on the process, so tasks on different machines agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are processed in blocks of about this many bytes, so memory does not follow the batch size."""

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = np.array([9, 10, 11, 12, 13, 32])


@dataclass
class Block:
    """Consecutive rows ``first`` to ``first + len(offsets) - 1`` of a batch as one byte buffer."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of a block: 64-bit hash, byte span, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective 64-bit mixing, so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for each byte."""
    return _BYTE_CODES[data]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def run_hasher(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Function that gives the hash of ``codes[start:end]`` for each pair; equal runs have equal hashes wherever they stand."""
    n = len(codes)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_FACTOR, n), out=sums[1:])
    inverse = _powers(_INVERSE, n + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each pair."""
    return run_hasher(codes)(starts, ends)


def blocks(texts: pa.Array) -> Iterator[Block]:
    """The texts of an Arrow column in blocks; a NULL is an empty text."""
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    if texts.null_count:  # a NULL may still own bytes of the buffer
        texts = texts.fill_null(b"")
        yield from blocks(texts)
        return
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        yield Block(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def whole(texts: pa.Array | pa.ChunkedArray) -> Block:
    """A column without NULLs as one block."""
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return Block(0, np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def words(block: Block, lower: bool = False, between: np.ndarray = _SPACES) -> Words:
    """Words are runs of bytes other than those in ``between``, by default space and U+0009 to U+000D; ``lower`` folds A-Z first."""
    data = block.data
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = ~np.isin(np.arange(256), between)[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[block.offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    hashes = run_hashes(_BYTE_CODES[data], starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, block.offsets))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def minimizers(codes: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share their minimizer: (its hash, first window start, windows, its start, text).

    The minimizer of a window is its run of ``gram`` codes with the smallest hash, the
    leftmost of equals, so it depends on the window's content alone.
    """
    n = len(codes)
    if n < window:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, none, none
    starts = np.arange(n - gram + 1)
    hashes = run_hashes(codes, starts, starts + gram)
    low = np.uint64(32)
    least = sliding_minimum((hashes >> low << low) | starts.astype(np.uint64), window - gram + 1)
    lengths = np.diff(offsets)
    within = starts[: n - window + 1] + window <= np.repeat(offsets[1:], lengths)[: n - window + 1]
    at = np.flatnonzero(within)
    chosen = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]])) if len(at) else at
    count = np.diff(np.concatenate([new, [len(at)]]))
    first = at[new]
    return hashes[chosen[new]], first, count, chosen[new], np.searchsorted(offsets, first, side="right") - 1
