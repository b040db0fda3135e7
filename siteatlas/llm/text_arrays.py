"""Texts as NumPy arrays: words, shingles and their 64-bit hashes without a loop over characters.

A block of texts is one byte array. Strings are compared by a polynomial hash
whose prefix sums give the hash of any word or substring in constant time.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
# One random number for each byte; A-Z share those of a-z where case does not count.
_EXACT = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system, as Spark keeps its Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown as needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 20)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up[:n], cls.down[:n]


@dataclass
class Block:
    """Consecutive texts of a batch: their bytes, and where each begins."""

    first: int  # row of the first text in the batch
    data: np.ndarray
    offsets: np.ndarray

    def prefix_hashes(self, fold_case: bool) -> np.ndarray:
        """Sums from which ``substring_hashes`` gives the hash of any part."""
        up, _ = _Powers.of(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _EXACT)[self.data] * up, out=sums[1:])
        return sums


def substring_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``start:end``; equal strings have equal hashes anywhere."""
    _, down = _Powers.of(len(sums))
    return mix((sums[end] - sums[start]) * down[start])


def blocks(texts: pa.Array, size: int = 1 << 21) -> Iterator[Block]:
    """Split a text column into blocks of about ``size`` bytes; a longer text is a block of its own.

    Missing texts count as empty.
    """
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Block(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


@dataclass
class Words:
    """The words of a block in order: hashes, first and last byte, and where each text's words begin."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


def words(block: Block) -> Words:
    """Words between white space, compared without regard to the case of A-Z."""
    solid = ~_SPACE[block.data]
    edge = np.zeros(len(solid) + 1, bool)
    edge[block.offsets] = True  # texts begin and end here
    before, after = np.r_[False, solid[:-1]], np.r_[solid[1:], False]
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    hashes = substring_hashes(block.prefix_hashes(True), start, end)
    return Words(hashes, start, end, np.searchsorted(start, block.offsets))


def shingles(own: np.ndarray, size: int = 5) -> np.ndarray:
    """Distinct hashes of a text's runs of ``size`` words, sorted; a shorter text is one run, none has none."""
    width = min(size, len(own))
    if not width:
        return own
    runs = np.full(len(own) - width + 1, width, np.uint64)
    for j in range(width):
        runs = mix(runs + own[j:len(own) - width + 1 + j])
    return np.unique(runs)
