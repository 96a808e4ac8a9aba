"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes.

The array is built in the steps of induced sorting: suffixes are classified as
smaller (S) or larger (L) than their right neighbour; the substrings between leftmost
S positions are sorted and named; the string of names is sorted in turn; and two
scans over the buckets induce the order of all other suffixes from it. A scan takes
one bucket at a time and moves all suffixes it induces with array operations.
"""

from __future__ import annotations

import numpy as np

from reelsmith.llm.rolling import span_hashes


def smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one to its right; the last one is."""
    n = len(text)
    step = np.sign(text[1:].astype(np.int32) - text[:-1])
    decides = np.where(step != 0, np.arange(n - 1), n)
    decides = np.minimum.accumulate(decides[::-1])[::-1]  # next place where neighbours differ
    out = np.ones(n, dtype=bool)
    known = decides < n
    out[:-1][known] = step[decides[known]] > 0
    out[:-1][~known] = False
    return out


def _scan(text: np.ndarray, moves: np.ndarray, seeds: list[np.ndarray], upward: bool) -> list[np.ndarray]:
    """One induction scan. Returns, per bucket, the induced suffixes in scanning order.

    ``moves`` marks the suffixes that this scan places; ``seeds`` holds, per bucket and
    in scanning order, the suffixes known beforehand, which come after the induced ones.
    """
    size = len(seeds)
    waiting: list[list[np.ndarray]] = [[] for _ in range(size)]
    out: list[np.ndarray] = []
    for c in range(size) if upward else range(size - 1, -1, -1):
        front = np.concatenate(waiting[c]) if waiting[c] else seeds[c][:0]
        levels = []
        while len(front):
            levels.append(front)
            before = front[front > 0] - 1
            front = before[moves[before] & (text[before] == c)]
        own = np.concatenate(levels) if levels else front
        out.append(own)
        scanned = np.concatenate([own, seeds[c]])
        before = scanned[scanned > 0] - 1
        before = before[moves[before]]
        letters = text[before]
        elsewhere = letters != c
        before, letters = before[elsewhere], letters[elsewhere]
        if len(before):
            order = np.argsort(letters, kind="stable")
            before, letters = before[order], letters[order]
            cuts = np.flatnonzero(np.diff(letters)) + 1
            for target, part in zip(letters[np.concatenate([[0], cuts])], np.split(before, cuts), strict=True):
                waiting[target].append(part)
    return out if upward else out[::-1]


def _by_bucket(text: np.ndarray, suffixes: np.ndarray, size: int) -> list[np.ndarray]:
    """Split suffixes by first letter, keeping their order."""
    order = np.argsort(text[suffixes], kind="stable")
    counts = np.bincount(text[suffixes], minlength=size)
    return np.split(suffixes[order], np.cumsum(counts)[:-1])


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, size: int) -> np.ndarray:
    """Order of all suffixes, induced from the leftmost-smaller ones in the given order."""
    seeds = _by_bucket(text, leftmost, size)
    larger = _scan(text, ~smaller, seeds, upward=True)
    end = len(text) - 1
    placed = _scan(text, smaller, [part[::-1] for part in larger], upward=False)
    placed[text[end]] = np.append(placed[text[end]], end)  # nothing right of the end induces it
    return np.concatenate([part for low, high in zip(larger, placed, strict=True) for part in (low, high[::-1])])


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, whose last name occurs nowhere else.

    Ranks of neighbouring runs are joined in pairs, so each round sorts runs twice as long,
    until all ranks differ.
    """
    rank, run = names.astype(np.int64), 1
    while rank.max(initial=0) + 1 < len(rank):
        following = np.zeros_like(rank)
        following[:-run] = rank[run:] + 1
        joined = rank * (len(rank) + 1) + following
        rank = np.unique(joined, return_inverse=True)[1]
        run *= 2
    return np.argsort(rank, kind="stable")


def suffix_array(text: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in order.

    ``text`` holds letters below ``size`` as unsigned 16-bit numbers and ends with a 0 that
    occurs nowhere else.
    """
    smaller = smaller_suffixes(text)
    is_leftmost = smaller.copy()
    is_leftmost[1:] &= ~smaller[:-1]
    is_leftmost[0] = False
    leftmost = np.flatnonzero(is_leftmost)
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost, size)
    # Inducing from any order of the leftmost suffixes sorts the substrings between them.
    first_pass = _induce(text, smaller, leftmost, size)
    in_order = first_pass[is_leftmost[first_pass]]
    ends = np.full(len(text), len(text), dtype=np.int64)
    ends[leftmost[:-1]] = leftmost[1:] + 1
    content = span_hashes(text.astype(np.uint64) + np.uint64(1), in_order, ends[in_order])
    names = np.zeros(len(text), dtype=np.int64)
    names[in_order] = np.concatenate([[0], np.cumsum(content[1:] != content[:-1])])
    order = _sort_names(names[leftmost])
    return _induce(text, smaller, leftmost[order], size)


def common_prefixes(text: np.ndarray, order: np.ndarray, breaks: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, the letters it shares with the one before it in ``order``, all suffixes sorted.

    Lengths are computed in text order: a suffix whose left neighbour continues the
    same match shares one letter less than that neighbour. Only the others are
    compared letter by letter, up to ``most``. Positions marked in ``breaks`` are
    always compared.
    """
    n = len(text)
    previous = np.empty(n, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    previous[order[0]] = n - 1
    compare = breaks.copy()
    compare[0] = True
    compare[1:] |= (text[:-1] != text[previous[1:] - 1]) | (previous[1:] == 0)
    at = np.flatnonzero(compare)
    padded = np.concatenate([text, np.zeros(most + 4, dtype=text.dtype)])
    words = np.ndarray(n + most, dtype=np.uint64, buffer=padded.tobytes(), strides=(text.itemsize,))
    lengths = np.zeros(n, dtype=np.int64)
    live = at
    for done in range(0, most, 4):  # four 16-bit letters at a time
        same = words[live + done] == words[previous[live] + done]
        stopped = live[~same]
        differs = words[stopped + done] ^ words[previous[stopped] + done]
        lengths[stopped] = done + sum((differs & np.uint64(mask)) == 0 for mask in (0xFFFF, 0xFFFFFFFF, 0xFFFFFFFFFFFF))
        live = live[same]
        lengths[live] = done + 4
    source = np.maximum.accumulate(np.where(compare, np.arange(n), 0))
    shared = np.maximum(lengths[source] - (np.arange(n) - source), 0)
    shared[order[0]] = 0
    return shared
