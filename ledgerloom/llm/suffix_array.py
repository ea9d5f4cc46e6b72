"""Suffix arrays of byte strings, their common prefixes, and merging them, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` (uint8) in the order of the suffixes that start there.

    Larsson-Sadakane refinement: positions start grouped by their first eight bytes, and
    each pass orders the members of the groups that are still shared by the group of what
    follows them, which doubles the sorted length.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    first = np.ndarray(n, ">u8", padded.data, strides=(1,)).astype(np.uint64)
    order = np.argsort(first, kind="stable")
    starts = np.concatenate([[True], first[order][1:] != first[order][:-1]]) if n else np.empty(0, bool)
    group, open_, length = np.empty(n, np.int64), np.arange(n), 8
    while len(open_):
        heads = open_[starts[open_]]
        sizes = np.diff(np.concatenate([np.searchsorted(open_, heads), [len(open_)]]))
        group[order[open_]] = np.repeat(heads, sizes)
        open_ = open_[np.repeat(sizes > 1, sizes)]
        members = order[open_]
        after = members + length
        # Past the end, the shorter suffix comes first; only the first pass meets more than one.
        rest = np.where(after < n, group[np.minimum(after, n - 1)] + 8, n - after + 7)
        key = group[members] * (n + 8) + rest
        by_key = np.argsort(key, kind="stable")
        order[open_], key = members[by_key], key[by_key]
        starts[open_[1:]] |= key[1:] != key[:-1]
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int, block: int = 512) -> np.ndarray:
    """For each place in a suffix array, the bytes shared with the place before, counted up to ``depth``.

    Kasai's rule: the next position of the text shares at most one byte less with its own
    neighbour. Blocks of the text advance side by side, each carrying its length along.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared, length = np.zeros(n, np.int64), np.zeros(-(-n // block), np.int64)
    for step in range(min(block, n)):
        i = np.arange(step, n, block)
        j, length = before[i], np.maximum(length[:len(i)] - 1, 0)
        length[j < 0] = 0
        more = np.flatnonzero(j >= 0)
        while len(more):
            more = more[(length[more] < depth) & (np.maximum(i[more], j[more]) + length[more] < n)]
            more = more[text[i[more] + length[more]] == text[j[more] + length[more]]]
            length[more] += 1
        shared[i] = length
    return shared[order]


class FirstOwners:
    """For strings of ``depth`` bytes, the smallest owner of each, gathered over several suffix arrays."""

    def __init__(self, depth: int):
        self.depth = depth
        self.strings, self.owners = np.empty(0, f"S{depth + 1}"), np.empty(0, np.int64)

    def _strings(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        cut = np.ones((len(at), self.depth + 1), np.uint8)  # a last byte keeps trailing zeros significant
        cut[:, :-1] = np.lib.stride_tricks.sliding_window_view(text, self.depth)[at]
        return np.ascontiguousarray(cut).view(f"S{self.depth + 1}").ravel()

    def groups(self, text: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Valid positions in suffix order, and for each the number of its group of equal strings."""
        order = suffix_array(text)
        new = common_prefixes(text, order, self.depth) < self.depth
        keep = valid[order]
        group = np.cumsum(new)[keep]
        return order[keep], np.cumsum(np.concatenate([[0], group[1:] != group[:-1]])) if len(group) else group

    def add(self, text: np.ndarray, at: np.ndarray, group: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Merge one suffix array by binary search; returns the strings of its groups."""
        if not len(at):
            return self.strings[:0]
        heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        strings, owners = self._strings(text, at[heads]), np.minimum.reduceat(owner, heads)
        place = np.searchsorted(self.strings, strings)
        known = np.zeros(len(strings), bool)
        inside = place < len(self.strings)
        known[inside] = self.strings[place[inside]] == strings[inside]
        self.owners[place[known]] = np.minimum(self.owners[place[known]], owners[known])
        self.strings = np.insert(self.strings, place[~known], strings[~known])
        self.owners = np.insert(self.owners, place[~known], owners[~known])
        return strings

    def of(self, strings: np.ndarray) -> np.ndarray:
        """The smallest owner of each of the given strings, all of which were added."""
        return self.owners[np.searchsorted(self.strings, strings)]
