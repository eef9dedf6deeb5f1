"""Induced suffix sorting with common-prefix values, for texts larger than memory.

The suffix array of many short pieces of text comes from induction: the
suffixes at local minima are sorted first, and one pass up and one pass down
the alphabet derive the order of all others.  Each pass takes suffix tuples
(position, length of the prefix shared with the one before) from a priority
queue and puts back the tuples of the preceding suffixes.  As tuples arrive in
order within each first character, the queue is a file per character, held in
memory while small and on the task's own disk beyond that.

Only the first ``DEPTH`` characters count: order and shared prefixes beyond
them do not matter to the search for repeated strings.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

DEPTH = 100
TUPLE = np.dtype([("at", "<i8"), ("shared", "<i2")])
# Bytes of one queue file kept in memory, and tuples handled at a time.
IN_MEMORY = 4 << 20
_CHUNK = 1 << 20
_ENDLESS = DEPTH + 1


class TupleFile:
    """First-in, first-out file of suffix tuples that share their first character."""

    def __init__(self) -> None:
        self.file = tempfile.SpooledTemporaryFile(max_size=IN_MEMORY)
        self.written = self.read = 0

    def put(self, at: np.ndarray, shared: np.ndarray) -> None:
        tuples = np.empty(len(at), TUPLE)
        tuples["at"], tuples["shared"] = at, np.minimum(shared, DEPTH)
        self.file.seek(self.written)
        self.file.write(tuples.tobytes())
        self.written += tuples.nbytes

    def take(self) -> np.ndarray:
        """The next tuples, none if all were read."""
        self.file.seek(self.read)
        tuples = np.frombuffer(self.file.read(min(_CHUNK * TUPLE.itemsize, self.written - self.read)), TUPLE)
        self.read += tuples.nbytes
        return tuples

    def all(self) -> np.ndarray:
        self.file.seek(0)
        return np.frombuffer(self.file.read(self.written), TUPLE)

    def close(self) -> None:
        self.file.close()


class InducedSort:
    """Suffixes of ``codes``: characters from 1 to 255, with a 0 after each piece of text."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        n = len(codes)
        kind = np.int32 if n < 1 << 31 else np.int64
        up = np.ones(n, bool)
        up[:-1] = codes[1:] > codes[:-1]
        # A suffix is smaller than the next one if the first change of character goes up.
        change = np.arange(n, dtype=kind)
        change[:-1][codes[1:] == codes[:-1]] = n - 1
        change = np.minimum.accumulate(change[::-1])[::-1]
        self.small = up[change]
        # Characters to the end of the piece, as far as they matter.
        change = np.arange(n, dtype=kind)
        change[codes != 0] = n - 1
        change = np.minimum.accumulate(change[::-1])[::-1]
        change -= np.arange(n, dtype=kind)
        self.left = np.minimum(change, DEPTH + 8).astype(np.uint8)

    def minima(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted suffixes at local minima, and the prefix each shares with the one before.

        Equal groups are split by eight characters more in every round.
        """
        small = self.small
        at = np.flatnonzero(small[1:] & ~small[:-1]) + 1
        padded = np.append(self.codes, np.zeros(DEPTH + 16, np.uint8))
        shared = np.zeros(len(at), np.int64)
        group = np.zeros(len(at), np.int64)
        open_ = np.arange(len(at))
        for depth in range(0, DEPTH, 8):
            if not len(open_):
                break
            here = at[open_]
            left = np.clip(self.left[here].astype(np.int64) - depth, 0, 8)
            key = np.zeros(len(here), np.uint64)
            for i in range(8):
                byte = np.where(i < left, padded[np.minimum(here + depth + i, len(padded) - 1)], 0)
                key = (key << np.uint64(8)) | byte.astype(np.uint64)
            order = np.lexsort((key, group[open_]))
            at[open_], key, left = here[order], key[order], left[order]
            tied = np.zeros(len(open_), bool)
            tied[1:] = group[open_][1:] == group[open_][:-1]
            differ = key[1:] ^ key[:-1]
            # Leading characters in which neighbours agree.
            agree = np.full(len(differ), 8)
            for i in range(8):
                agree = np.where((agree == 8) & ((differ >> np.uint64(56 - 8 * i)) & np.uint64(255) != 0), i, agree)
            agree = np.minimum(agree, np.minimum(left[1:], left[:-1]))
            inside = open_[1:][tied[1:]]
            shared[inside] = depth + agree[tied[1:]]
            split = tied.copy()
            split[1:] &= (agree < 8)
            new = np.cumsum(~tied | split)
            group[open_] = new
            more = np.zeros(len(open_), bool)
            more[1:] = tied[1:] & ~split[1:]
            more[:-1] |= more[1:]
            open_ = open_[more]
        return at, shared

    def _induce(self, tuples: np.ndarray, small: bool, queues: dict, since: np.ndarray) -> None:
        """Queue the preceding suffixes that the given pass derives from ``tuples``.

        ``since`` has, for each character, the shortest prefix shared by
        neighbours seen since the last arrival in its queue.
        """
        before = tuples["at"] - 1
        shared = tuples["shared"].astype(np.int64)
        ok = (before >= 0) & (self.small[before] == small) & (self.codes[before] > 0)
        where = np.flatnonzero(ok)
        target = self.codes[before[where]]
        order = np.argsort(target, kind="stable")
        where, target = where[order], target[order]
        cuts = np.flatnonzero(np.append(True, target[1:] != target[:-1])) if len(target) else np.zeros(0, np.int64)
        lowest = shared.min()
        fresh = np.minimum(since, lowest)
        for begin, end in zip(cuts, np.append(cuts[1:], len(target))):
            char, arrivals = target[begin], where[begin:end]
            least = np.minimum.reduceat(shared[:arrivals[-1] + 1], np.append(0, arrivals[:-1] + 1))
            least[0] = min(least[0], since[char])
            if char not in queues:
                queues[char] = TupleFile()
                least[0] = -1
            queues[char].put(before[arrivals], least + 1)
            rest = shared[arrivals[-1] + 1:]
            fresh[char] = rest.min() if len(rest) else _ENDLESS
        since[:] = fresh

    def _seam(self, a: int, b: int) -> int:
        """Characters shared by two suffixes."""
        most = int(min(DEPTH, self.left[a], self.left[b]))
        differ = np.flatnonzero(self.codes[a:a + most] != self.codes[b:b + most])
        return int(differ[0]) if len(differ) else most

    def buckets(self) -> Iterator[np.ndarray]:
        """All suffixes as tuples: a sorted array for each first character, the last character first."""
        minima, shared = self.minima()
        first = np.searchsorted(self.codes[minima], np.arange(257))
        large: dict[int, TupleFile] = {}
        since = np.full(256, _ENDLESS)
        for char in range(256):
            last = None
            while char in large and len(tuples := large[char].take()):
                self._induce(tuples, False, large, since)
                last = int(tuples["at"][-1])
            if first[char] < first[char + 1]:
                part = np.empty(first[char + 1] - first[char], TUPLE)
                part["at"] = minima[first[char]:first[char + 1]]
                part["shared"] = np.minimum(shared[first[char]:first[char + 1]], DEPTH)
                part["shared"][0] = 0 if last is None else self._seam(last, int(part["at"][0]))
                self._induce(part, False, large, since)
        del minima, shared
        # Downwards a tuple's prefix is the one shared with the suffix after it.
        little: dict[int, TupleFile] = {}
        since[:] = _ENDLESS
        for char in range(255, 0, -1):
            last = None
            while char in little and len(tuples := little[char].take()):
                self._induce(tuples, True, little, since)
                last = int(tuples["at"][-1])
            upper = little.pop(char).all() if char in little and last is not None else np.zeros(0, TUPLE)
            lower = large.pop(char).all() if char in large else np.zeros(0, TUPLE)
            if len(lower):
                down = lower[::-1].copy()
                down["shared"][1:] = lower["shared"][:0:-1]
                down["shared"][0] = 0 if last is None else self._seam(last, int(down["at"][0]))
                self._induce(down, True, little, since)
            up = upper[::-1].copy()
            if len(up):
                up["shared"][1:] = upper["shared"][:0:-1]
                up["shared"][0] = self._seam(int(lower["at"][-1]), int(up["at"][0])) if len(lower) else 0
            yield np.concatenate([lower, up])


def repeats(codes: np.ndarray) -> np.ndarray:
    """Positions whose first ``DEPTH`` characters also stand at an earlier position."""
    found = []
    for tuples in InducedSort(codes).buckets():
        if not len(tuples):
            continue
        same = tuples["shared"] >= DEPTH
        same[0] = False
        begin = np.flatnonzero(~same)
        first = np.repeat(np.minimum.reduceat(tuples["at"], begin), np.diff(np.append(begin, len(tuples))))
        found.append(tuples["at"][tuples["at"] != first])
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
