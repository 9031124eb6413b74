"""Suffix array by two-stage sorting, and the repeats that it shows.

Only suffixes smaller than their successors are sorted directly.  Each of the
others is its first byte before a suffix that is already placed, so a scan
over the buckets of first bytes puts them in order.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one that starts a byte later."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    known = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(known[::-1])[::-1]] > 0


def sort_directly(data: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the first ``depth`` bytes from each."""
    padded = np.frombuffer(data + bytes(8), np.uint8)
    heads = np.zeros(len(starts), np.uint64)
    for i in range(8):
        heads = heads << np.uint64(8) | padded[starts + i]
    order = np.argsort(heads, kind="stable")
    starts, heads = starts[order], heads[order]
    edges = np.flatnonzero(np.concatenate(([True], heads[1:] != heads[:-1], [True])))
    tied = np.flatnonzero(np.diff(edges) > 1)
    for low, high in zip(edges[tied].tolist(), edges[tied + 1].tolist(), strict=True):
        starts[low:high] = sorted(starts[low:high].tolist(), key=lambda i: data[i : i + depth])
    return starts


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first ``depth``
    bytes."""
    text = np.frombuffer(data, np.uint8)
    small = smaller_than_next(text)
    direct = sort_directly(data, np.flatnonzero(small), depth)
    ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    placed = []
    for byte in range(256):
        # Runs of one byte place their own predecessors, one step at a time.
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
        bucket.append(direct[ends[byte] : ends[byte + 1]])
        here = np.concatenate(bucket)
        placed.append(here)
        before = here[here > 0] - 1
        before = before[~small[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        firsts = text[before]
        for at in np.flatnonzero(np.diff(firsts, prepend=-1)) if len(before) else ():
            waiting[firsts[at]].append(before[at : np.searchsorted(firsts, firsts[at], "right")])
    return np.concatenate(placed)


def repeated_starts(data: bytes, wanted: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``wanted`` starts (a mask) begin a string of ``length``
    bytes that another wanted start begins too.

    Equal strings are neighbours in the suffix array; their common prefix
    has at least ``length`` bytes."""
    order = suffix_array(data, length)
    order = order[wanted[order]]
    at = order.tolist()
    same = np.fromiter((data[a : a + length] == data[b : b + length] for a, b in zip(at, at[1:])), bool, max(0, len(at) - 1))
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated
