"""Pairs of similar sets among a few thousand, found with a tree of signatures.

A set's signature is a bitmap with a bit for each element's hash.  Leaves hold
sets, nodes hold the bits of all sets below them and their range of sizes.  Two
nodes are compared level by level: if the bits they share, and their sizes,
can't give any pair below them the overlap asked for, the pair is dropped with
everything below.

That works if neighbouring leaves are alike, so that a node's bitmap isn't much fuller
than theirs, and if bitmaps have many more bits than a set has elements.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
BITS = 2 * FAN_OUT**2  # for each element of an average set: nodes of unlike sets then share too few bits
WORDS_AT_ONCE = 1 << 20


def signature_words(sets: list[np.ndarray]) -> int:
    """64-bit words of the signatures of these sets."""
    return max(1, -(-BITS * sum(map(len, sets)) // (64 * max(1, len(sets)))))


class SignatureTree:
    """Levels from the leaves to the root; each has ``bits``, ``least`` and
    ``most`` (sizes), and ``hidden``: at most so many elements of a set below
    share a bit with another of its elements."""

    def __init__(self, sets: list[np.ndarray], words: int | None = None):
        words = words or signature_words(sets)
        size = np.array([len(s) for s in sets], dtype=np.int64)
        bits = np.zeros((len(sets), words), dtype=np.uint64)
        values = np.concatenate(sets).astype(np.uint64)
        row = np.repeat(np.arange(len(sets)), size)
        place = values % np.uint64(words * 64)
        np.bitwise_or.at(bits, (row, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
        hidden = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, size, size, hidden)]
        while len(bits) > 1:
            first = np.arange(0, len(bits), FAN_OUT)
            bits = np.bitwise_or.reduceat(bits, first, axis=0)
            _, least, most, hidden = self.levels[-1]
            self.levels.append((bits, np.minimum.reduceat(least, first), np.maximum.reduceat(most, first), np.maximum.reduceat(hidden, first)))


def _possible(a: tuple, b: tuple, i: np.ndarray, j: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of nodes may hold two sets this similar."""
    sizes = (a[2][i] >= similarity * b[1][j] - 1e-9) & (b[2][j] >= similarity * a[1][i] - 1e-9)
    i, j = i[sizes], j[sizes]
    shared = np.empty(len(i), dtype=np.int64)
    step = max(1, WORDS_AT_ONCE // a[0].shape[1])
    for k in range(0, len(i), step):
        part = slice(k, k + step)
        shared[part] = np.bitwise_count(a[0][i[part]] & b[0][j[part]]).sum(axis=1, dtype=np.int64)
    overlap = shared + np.minimum(a[3][i], b[3][j])
    needed = similarity / (1 + similarity) * (a[1][i] + b[1][j])
    sizes[sizes] = overlap >= needed - 1e-6
    return sizes


def candidate_pairs(left: SignatureTree, right: SignatureTree, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of leaves that may be similar, by walking both trees at once.  With
    one tree twice, each pair comes once."""
    same = left is right
    depth = max(len(left.levels), len(right.levels))
    i, j = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for level in range(depth - 1, -1, -1):
        a, b = (t.levels[min(level, len(t.levels) - 1)] for t in (left, right))
        keep = _possible(a, b, i, j, similarity)
        i, j = i[keep], j[keep]
        if level == 0:
            break
        below = np.arange(FAN_OUT)
        na, nb = (len(t.levels[min(level - 1, len(t.levels) - 1)][0]) for t in (left, right))
        ci = i[:, None] * FAN_OUT + below if level < len(left.levels) else i[:, None]
        cj = j[:, None] * FAN_OUT + below if level < len(right.levels) else j[:, None]
        i, j = (x.ravel() for x in np.broadcast_arrays(ci[:, :, None], cj[:, None, :]))
        real = (i < na) & (j < nb)
        if same:
            real &= i <= j if level > 1 else i < j
        i, j = i[real], j[real]
    return i, j


def _find(root: np.ndarray) -> np.ndarray:
    while True:
        step = root[root]
        if (step == root).all():
            return root
        root = step


def linked_sets(left: list[np.ndarray], right: list[np.ndarray] | None, numerator: int, denominator: int) -> np.ndarray:
    """For each set of ``left + right`` the index of the first set it is connected
    to by pairs of Jaccard similarity ``numerator / denominator`` or more: pairs
    within ``left``, or between ``left`` and ``right`` if given.  Elements ascend
    and are distinct within a set.

    Pairs that earlier ones have already connected aren't counted out, so a large
    group of near copies takes about as many exact checks as it has sets.
    """
    similarity = numerator / denominator
    sets = left if right is None else left + right
    words = signature_words(sets)
    tree = SignatureTree(left, words)
    i, j = candidate_pairs(tree, tree if right is None else SignatureTree(right, words), similarity)
    j = j if right is None else j + len(left)
    root = np.arange(len(sets))
    while len(i):
        _, first = np.unique(j, return_index=True)  # one pair for each set at a time
        for a, b in zip(i[first], j[first]):
            x, y = sets[a], sets[b]
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            both = int((y[at] == x).sum())
            if denominator * both >= numerator * (len(x) + len(y) - both):
                ra, rb = a, b
                while root[ra] != ra:
                    ra = root[ra]
                while root[rb] != rb:
                    rb = root[rb]
                root[max(ra, rb)] = min(ra, rb)
        left_over = np.ones(len(i), dtype=bool)
        left_over[first] = False
        root = _find(root)
        left_over &= root[i] != root[j]
        i, j = i[left_over], j[left_over]
    return root
