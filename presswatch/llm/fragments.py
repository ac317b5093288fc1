"""Two tokenizations of the same bytes, matched group by group and fragment by fragment.

A group is the tokens between two neighbouring places where tokens of both kinds end.
A fragment covers some tokens of each kind that follow one another in a text: an open
head up to its first such place, closed groups, and an open tail.  Neighbouring
fragments join into one, and it doesn't matter which are joined first, so the parts of
a long text can be worked out apart and joined in a tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PAIR_BITS = 32  # a pair of ids: the first kind's id above the second's


class Spelling:
    """The bytes of each token of a vocabulary, and its id as text."""

    def __init__(self, tokens: list[bytes], last: bytes):
        """``last`` stands after the last token of a group; a comma after the others."""
        self.size = np.array([len(t) for t in tokens], dtype=np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.names = np.array([b"%d," % k for k in range(len(tokens))] + [b"%d%b" % (k, last) for k in range(len(tokens))], dtype=object)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """All bytes of these tokens."""
        size = self.size[ids]
        shift = self.first[ids] - (np.cumsum(size) - size)
        return self.data[np.arange(size.sum()) + np.repeat(shift, size)]

    def named(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.names[ids + last * len(self.size)]


@dataclass
class Groups:
    """Closed groups: ``names`` of their tokens in order, group by group, those of the
    first kind before the others; the byte after each overlap of two tokens (``link``),
    with the two ids as ``pair``; and the byte after each group (``end``)."""

    names: np.ndarray
    link: np.ndarray
    pair: np.ndarray
    end: np.ndarray


def closed_groups(a: np.ndarray, b: np.ndarray, spell_a: Spelling, spell_b: Spelling) -> Groups:
    """The groups of tokens that begin and end together.

    A byte belongs to one token of each kind, so every stretch between neighbouring
    ends of any kind is the whole overlap of one pair.
    """
    end_a, end_b = np.cumsum(spell_a.size[a]), np.cumsum(spell_b.size[b])
    ends = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 1), dtype=bool)
    ends[0, end_a], ends[1, end_b] = True, True
    link = np.flatnonzero(ends[0] | ends[1])
    in_a, in_b = (np.cumsum(e[link]) - e[link] for e in ends)  # tokens that ended before
    last = ends[0, link] & ends[1, link]
    until_a, until_b = in_a[last] + 1, in_b[last] + 1  # tokens up to the end of each group
    group_a, group_b = (np.repeat(np.arange(len(x)), np.diff(x, prepend=0)) for x in (until_a, until_b))
    names = np.empty(len(a) + len(b), dtype=object)
    last_a, last_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    last_a[until_a - 1], last_b[until_b - 1] = True, True
    names[np.arange(len(a)) + np.append(0, until_b)[group_a]] = spell_a.named(a, last_a)
    names[np.arange(len(b)) + until_a[group_b]] = spell_b.named(b, last_b)
    return Groups(names, link, a[in_a].astype(np.int64) << PAIR_BITS | b[in_b].astype(np.int64), link[last])


@dataclass
class Fragment:
    """``lead``: how many bytes after the first token of the second kind that of the
    first kind begins.  An open fragment has all its tokens in ``head``."""

    lead: int
    head: tuple[np.ndarray, np.ndarray]
    closed: bool
    groups: bytes
    pairs: np.ndarray
    times: np.ndarray
    tail: tuple[np.ndarray, np.ndarray]


NO_TOKENS = np.zeros(0, dtype=np.int64)


def fragment(lead: int, a: np.ndarray, b: np.ndarray, spell_a: Spelling, spell_b: Spelling) -> Fragment:
    """The fragment of these tokens."""
    end_a, end_b = lead + np.cumsum(spell_a.size[a]), np.cumsum(spell_b.size[b])
    _, at_a, at_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
    at_a, at_b = at_a + 1, at_b + 1
    if lead == 0:
        at_a, at_b = np.append(0, at_a), np.append(0, at_b)
    if not len(at_a):
        return Fragment(lead, (a, b), False, b"", NO_TOKENS, NO_TOKENS, (NO_TOKENS, NO_TOKENS))
    found = closed_groups(a[at_a[0] : at_a[-1]], b[at_b[0] : at_b[-1]], spell_a, spell_b) if at_a[-1] > at_a[0] else None
    pairs, times = np.unique(found.pair, return_counts=True) if found else (NO_TOKENS, NO_TOKENS)
    groups = b"".join(found.names.tolist()) if found else b""
    return Fragment(lead, (a[: at_a[0]], b[: at_b[0]]), True, groups, pairs, times, (a[at_a[-1] :], b[at_b[-1] :]))


def joined(left: Fragment, right: Fragment, spell_a: Spelling, spell_b: Spelling) -> Fragment:
    """One fragment of two neighbours.  Only the open tokens between them are matched."""
    open_ = left.tail if left.closed else left.head
    middle = fragment(0 if left.closed else left.lead, *(np.concatenate(x) for x in zip(open_, right.head)), spell_a, spell_b)
    pairs, which = np.unique(np.concatenate([left.pairs, middle.pairs, right.pairs]), return_inverse=True)
    times = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(times, which, np.concatenate([left.times, middle.times, right.times]))
    return Fragment(
        left.lead,
        left.head if left.closed else middle.head,
        left.closed or middle.closed or right.closed,
        left.groups + middle.groups + right.groups,
        pairs,
        times,
        right.tail if right.closed else middle.tail,
    )
