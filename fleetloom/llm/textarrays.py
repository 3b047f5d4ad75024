"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

For use inside Arrow batches on the executors: no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken together up to so many bytes; a longer text is taken alone, and whole.
SLICE_BYTES = 1 << 20

_STEP = 0xD6E8FEB86659FD93
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """Table of 256 booleans: true outside the spans (first and last byte)."""
    table = np.ones(256, dtype=bool)
    for first, last in spans:
        table[first : last + 1] = False
    return table


#: Bytes of words that white space parts: [^\\x20\\x09-\\x0D].
NOT_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words of letters and digits, after lower-casing A-Z.
ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into ``(first row, last row + 1, bytes, offsets)``; null texts are empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    ends = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(step: int, n: int) -> np.ndarray:
    if step not in _powers or len(_powers[step]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), step, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n > SLICE_BYTES + 1:
            return table
        _powers[step] = table
    return _powers[step]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for many spans."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(_STEP, len(data))[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_STEP_BACK, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the index of the first word of each text (and the end)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    low = LOWER[data]
    is_word = inside[low]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before, after = np.zeros_like(is_word), np.zeros_like(is_word)
    before[1:], after[:-1] = is_word[:-1], is_word[1:]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(is_word & ~before), np.flatnonzero(is_word & ~after) + 1
    return span_hashes(low, starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words of one text, as sorted hashes.

    A shorter text has its whole sequence as its only one; a text without words has none.
    """
    n = min(size, len(hashes))
    if not n:
        return hashes[:0]
    total = hashes[: len(hashes) - n + 1] * np.uint64(n)
    for k in range(1, n):
        total = mix(total) + hashes[k : len(hashes) - n + 1 + k]
    return np.unique(mix(total))
