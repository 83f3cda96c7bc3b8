"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than space and the control characters tab to carriage
return. UTF-8 never uses those byte values inside a character, so texts are read as bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)
_BLOCK = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stream(n: int, seed: int) -> np.ndarray:
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32))
               * np.uint64(0x9E3779B97F4A7C15))


_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_EXACT = _stream(256, 1)
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and each text's start (one more for the end).

    Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def find_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and how many words lie before each text."""
    edge = np.empty(len(data) + 1, dtype=bool)
    space = _IS_SPACE[data]
    edge[1:-1] = space[1:] != space[:-1]
    edge[0] = len(data) > 0 and not space[0]
    edge[-1] = len(data) > 0 and not space[-1]
    bounds = np.flatnonzero(edge)
    begin, end = bounds[0::2], bounds[1::2]
    cuts = starts[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[~space[cuts] & ~space[cuts - 1]] if len(cuts) else cuts
    if len(cuts):
        # Texts lie back to back, so a word that touches the next text's first word is cut there.
        begin = np.sort(np.concatenate([begin, cuts]))
        end = np.sort(np.concatenate([end, cuts]))
    return begin, end, np.searchsorted(begin, starts)


def hash_words(data: np.ndarray, begin: np.ndarray, end: np.ndarray,
               lower: bool = False) -> np.ndarray:
    """A 64-bit hash per word; `lower` reads A-Z as a-z. Long inputs go block by block."""
    out = np.empty(len(begin), dtype=np.uint64)
    codes = _LOWER if lower else _EXACT
    at = 0
    while at < len(begin):
        to = max(at + 1, int(np.searchsorted(end, begin[at] + _BLOCK, side="right")))
        lo, hi = int(begin[at]), int(end[to - 1])
        first = begin[at:to] - lo
        lengths = end[at:to] - begin[at:to]
        gaps = np.zeros(hi - lo, dtype=np.int32)
        gaps[first[1:]] = np.diff(first)
        place = np.arange(hi - lo, dtype=np.int32) - np.cumsum(gaps, dtype=np.int32)
        terms = codes[data[lo:hi]]
        terms *= _stream(int(place.max()) + 1, 2)[place]
        terms[_IS_SPACE[data[lo:hi]]] = 0
        out[at:to] = mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))
        at = to
    return out


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` consecutive words (fewer words: none)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k, factor in enumerate(_stream(size, 3) | np.uint64(1)):
        total += words[k:k + n] * factor
    return mix(total)


def shingles(column: pa.Array, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and each text's start among them.

    A text with fewer than `size` words has its whole word sequence as one shingle; a text
    without words has none.
    """
    data, starts = text_bytes(column)
    begin, end, before = find_words(data, starts)
    hashes = hash_words(data, begin, end, lower)
    counts = np.diff(before)
    runs = hash_runs(hashes, size)
    text = np.repeat(np.arange(len(counts)), counts)
    # A run belongs to a text if all its words do.
    last = before[1:][text] - size if len(text) else text
    inside = np.flatnonzero(np.arange(len(text)) <= last)
    owner, values = text[inside], runs[inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [mix(hash_runs(hashes[before[i]:before[i + 1]], int(counts[i]))
                     + np.uint64(counts[i])) for i in short]
        owner, values = np.concatenate([owner, short]), np.concatenate([values, *whole])
    if len(short):
        order = np.argsort(owner, kind="stable")
        owner, values = owner[order], values[order]
    cuts = np.searchsorted(owner, np.arange(len(counts) + 1))
    for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        values[lo:hi].sort()
    if len(values):
        new = np.r_[True, (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])]
        owner, values = owner[new], values[new]
    return values, np.searchsorted(owner, np.arange(len(counts) + 1))
