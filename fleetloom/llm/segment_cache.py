"""Tokenise each distinct word of a partition once.

Neither byte-level BPE nor BPE pieces merge across a single space between two words, so a text
may be cut there and its parts encoded alone. Most parts repeat; their ids are kept.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from fleetloom.llm.textarrays import SLICE_BYTES, byte_set, span_hashes

_INK = byte_set((0x20, 0x20), (0x09, 0x0D), (0x1C, 0x1F))
#: Distinct parts kept; beyond, the cache starts again. Bounds memory, not results.
MOST_PARTS = 2_000_000
_NONE = (np.empty(0, np.uint64), np.empty(0, np.int64))


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[s : s + n]`` for every start and size, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


class SegmentCache:
    """Ids of texts by an encoder of short strings.

    ``drop_space``: the encoder itself puts a space before each string. Parts are told apart by
    64-bit hashes.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], drop_space: bool):
        self.encode, self.drop_space = encode, drop_space
        self._clear()

    def _clear(self) -> None:
        self.tiers = [_NONE, _NONE]  # hashes in order, and their parts: many old, few new
        self.starts, self.sizes, self.ids, self.used = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(SLICE_BYTES, np.int32), 0

    def _keep(self, hashes: np.ndarray, parts: list[str]) -> None:
        found = self.encode(parts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(2 * len(self.ids) + len(flat), np.int32)])
        self.ids[self.used : self.used + len(flat)] = flat
        new = (hashes, np.arange(len(self.starts), len(self.starts) + len(hashes)))
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.used += len(flat)
        old, recent = self.tiers[0], self._merge(self.tiers[1], new)
        self.tiers = [self._merge(old, recent), _NONE] if len(recent[0]) * 8 > len(old[0]) else [old, recent]

    @staticmethod
    def _merge(a: tuple, b: tuple) -> tuple:
        keys = np.concatenate([a[0], b[0]])
        order = np.argsort(keys, kind="stable")
        return keys[order], np.concatenate([a[1], b[1]])[order]

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and where each text's ids begin (and the end)."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        if len(self.starts) > MOST_PARTS:
            self._clear()
        space, ink, wide = data == 0x20, _INK[data], data >= 0x80
        cut = np.zeros(len(data), bool)
        cut[1:-1] = space[1:-1] & ink[:-2] & ink[2:] & ~(wide[:-2] & wide[2:])
        first = offsets[:-1][np.diff(offsets) > 0]
        cut[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False  # a last space stays with its word
        cut[first] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        at = np.searchsorted(starts, offsets)
        if self.drop_space:
            inner = np.ones(len(starts), bool)
            inner[np.searchsorted(starts, first)] = False
            starts = starts + inner
        hashes = span_hashes(data, starts, ends)
        keys, one, back = np.unique(hashes, return_index=True, return_inverse=True)
        parts = self._find(keys)
        if (missing := parts < 0).any():
            raw = data.tobytes()
            self._keep(keys[missing], [raw[a:b].decode() for a, b in zip(starts[one[missing]].tolist(), ends[one[missing]].tolist())])
            parts = self._find(keys)
        parts = parts[back]
        sizes = self.sizes[parts]
        return gather(self.ids, self.starts[parts], sizes), np.concatenate([[0], np.cumsum(sizes)])[at]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1)
        for known, parts in self.tiers:
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                found = np.where(known[at] == keys, parts[at], found)
        return found
