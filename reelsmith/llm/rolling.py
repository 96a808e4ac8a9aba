"""Hashes of words and of runs of tokens, computed for many texts at once with numpy.

Every hash depends on content alone, so equal words and equal runs hash alike in
every task of a job. Arithmetic is modulo 2**64 throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Texts are joined into buffers of about this many bytes. That bounds memory whatever
# the batch size and keeps the arrays in the processor's cache. A longer text gets a
# buffer of its own.
BUFFER_BYTES = 250_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


class _Powers:
    """Powers of one base, grown on demand and kept for the life of the process."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.values = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 2 * BUFFER_BYTES), self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_POWERS = _Powers(_BASE)
_INVERSE = _Powers(_BASE_INVERSE)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every pair of bounds."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS.upto(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSE.upto(len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring values; empty when there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS.upto(len(values)), out=sums[1:])
    return mix((sums[width:] - sums[:n]) * _INVERSE.upto(n))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, by doubling the span compared."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[: len(values) - width + 1], out[width - span:]) if span < width else out


def buffers(texts: Iterable[bytes], limit: int = BUFFER_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into consecutive lists of about ``limit`` bytes, each with its first index."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        if held and size + len(text) > limit:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth table of the byte values inside the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words parted by blanks, tabs and line ends; every other byte belongs to a word.
PLAIN_WORDS = ~byte_set((0x20, 0x20), (0x09, 0x0D))
# Words of digits, letters and everything beyond ASCII.
LETTER_WORDS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_AS_IS = np.arange(256, dtype=np.uint64)
_LOWER = _AS_IS + np.where(byte_set((0x41, 0x5A)), 32, 0).astype(np.uint64)


class Words:
    """The words of several texts: byte bounds, hashes, and where each text's words begin.

    ``raw`` holds the texts parted by one blank; ``first[i]:first[i + 1]`` are the
    words of text ``i``.
    """

    def __init__(self, texts: list[bytes], in_word: np.ndarray = PLAIN_WORDS, lower: bool = False):
        self.raw = b" " + b" ".join(texts) + b" "
        codes = np.frombuffer(self.raw, dtype=np.uint8)
        inside = in_word[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = span_hashes(mix((_LOWER if lower else _AS_IS) + np.uint64(1))[codes], self.starts, self.ends)
        text_starts = np.cumsum([1] + [len(t) + 1 for t in texts])
        self.first = np.searchsorted(self.starts, text_starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)
