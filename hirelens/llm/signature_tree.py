"""Trees of token bitmaps that find similar sets without comparing all of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 1024
WORDS = BITS // 64
LEAF = 32
FANOUT = 8
PARITY_BITS = 4096


def bitmaps(owner: np.ndarray, tokens: np.ndarray, n_sets: int) -> np.ndarray:
    """One bitmap of hashed tokens per set; ``owner`` is each token's set."""
    maps = np.zeros((n_sets, WORDS), np.uint64)
    bit = tokens >> np.uint64(54)
    np.bitwise_or.at(maps, (owner, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return maps


def parity_maps(owner: np.ndarray, tokens: np.ndarray, n_sets: int) -> np.ndarray:
    """For each set, whether an even or odd number of its tokens fall on each of ``PARITY_BITS`` places.

    Two sets differ in at least as many tokens as their maps differ in places. This tells large
    sets apart, whose plain bitmaps are nearly full.
    """
    maps = np.zeros((n_sets, PARITY_BITS // 64), np.uint64)
    bit = tokens & np.uint64(PARITY_BITS - 1)
    np.bitwise_xor.at(maps, (owner, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
    return maps


def _count(maps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(maps).sum(axis=-1, dtype=np.int64)


def needed_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Least intersection of two sets of sizes a and b at ``percent`` % Jaccard similarity."""
    return -(-(percent * (a + b)) // (100 + percent))


def _levels(sizes: np.ndarray, maps: np.ndarray) -> list[tuple]:
    """Nodes of each level, leaves first: OR of the bitmaps, size range, most tokens that share a bit."""
    level, step = (maps, sizes, sizes, sizes - _count(maps)), LEAF
    levels = []
    while not levels or len(level[1]) > 1:
        at = np.arange(0, len(level[1]), step)
        level = (np.bitwise_or.reduceat(level[0], at, axis=0), np.minimum.reduceat(level[1], at),
                 np.maximum.reduceat(level[2], at), np.maximum.reduceat(level[3], at))
        levels.append(level)
        step = FANOUT
    return levels


def _may_match(u: tuple, v: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    shared = _count(u[0][i] & v[0][j]) + np.minimum(u[3][i], v[3][j])
    fits = (100 * u[2][i] >= percent * v[1][j]) & (100 * v[2][j] >= percent * u[1][i])
    return fits & (shared >= needed_overlap(u[1][i], v[1][j], percent))


def _sets_may_match(sizes: np.ndarray, maps: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Indexes of the pairs (a, b) of single sets that sizes and bitmaps allow."""
    near = np.flatnonzero(100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b]))
    a, b = a[near], b[near]
    x, y = maps[a], maps[b]
    most = _count(x & y) + np.minimum(sizes[a] - _count(x), sizes[b] - _count(y))
    return near[most >= needed_overlap(sizes[a], sizes[b], percent)]


def leaf_pairs(block: np.ndarray, sizes: np.ndarray, maps: np.ndarray,
               percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``candidate_pairs`` for many blocks of up to one leaf each, whose rows lie together."""
    for apart in range(1, LEAF):
        a = np.flatnonzero(block[apart:] == block[:-apart])
        if not len(a):
            return
        ok = _sets_may_match(sizes, maps, a, a + apart, percent)
        if len(ok):
            yield a[ok], a[ok] + apart


def candidate_pairs(sizes: np.ndarray, maps: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets that can reach ``percent`` % Jaccard similarity, a few leaves at a time.

    ``sizes`` must be in ascending order. The tree is walked against itself from the root: a pair of
    nodes is dropped when the size ranges rule it out or when the largest possible overlap of
    any two members, read off the combined bitmaps, is too small. No similar pair is lost.
    """
    levels = _levels(sizes, maps)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, i, j = stack.pop()
        if depth:
            below = levels[depth - 1]
            a = (i[:, None] * FANOUT + np.arange(FANOUT))[:, :, None]
            b = (j[:, None] * FANOUT + np.arange(FANOUT))[:, None, :]
            a, b = (x.ravel() for x in np.broadcast_arrays(a, b))
            real = (a <= b) & (b < len(below[1]))
            a, b = a[real], b[real]
            ok = _may_match(below, below, a, b, percent)
            a, b = a[ok], b[ok]
            stack += [(depth - 1, a[k:k + 64], b[k:k + 64]) for k in range(0, len(a), 64)]
            continue
        for leaf_a, leaf_b in zip(i.tolist(), j.tolist()):
            a = np.arange(leaf_a * LEAF, min(len(sizes), leaf_a * LEAF + LEAF))
            b = np.arange(leaf_b * LEAF, min(len(sizes), leaf_b * LEAF + LEAF))
            a, b = (x.ravel() for x in np.meshgrid(a, b, indexing="ij"))
            a, b = a[a < b], b[a < b]
            ok = _sets_may_match(sizes, maps, a, b, percent)
            if len(ok):
                yield a[ok], b[ok]
