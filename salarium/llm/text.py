"""Words of whole texts and hashes of word windows, over Arrow columns with numpy.

A word is a longest run of characters other than the ASCII white space
U+0020 and U+0009 to U+000D.  UTF-8 bytes of other characters never take those
values, so words can be found in the encoded text.  Hashes have 64 bits and
depend only on the words, so every executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each run, one run after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def runs_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and end of every longest run of true values that stays within one text."""
    edges = np.zeros(len(inside) + 1, bool)
    edges[1:-1] = inside[1:] != inside[:-1]
    edges[[0, -1]] = True
    edges[offsets] = True
    cuts = np.flatnonzero(edges)
    kept = inside[cuts[:-1]]
    return cuts[:-1][kept], cuts[1:][kept]


def byte_strings(column: pa.LargeBinaryArray) -> list[bytes]:
    """The values of a column without nulls, cut from its buffer at once."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1].tolist()
    raw = data.to_pybytes() if data is not None else b""
    return [raw[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


_powers = np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1 << 16), _MULTIPLIER, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def text_chunks(
    column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about `limit` bytes.

    Yields (first row, end row, bytes, offsets of the texts in those bytes).  A
    null text counts as empty; a text longer than the limit is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, end, raw[ends[first] : ends[end]], ends[first : end + 1] - ends[first]
        first = end


def hashed_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a run of texts, and where each text's words begin.

    The second array has one entry per text and one for the end.  `fold_case`
    reads A-Z as a-z.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    first = starts[0]
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(first, len(data)) - np.repeat(starts, spans)
    values = _byte_values()[data[first:]] * _powers_to(int(spans.max()))[place]
    values[~inside[first:]] = 0
    return mix(np.add.reduceat(values, starts - first)), np.searchsorted(starts, offsets, "left")


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every `length` consecutive words; windows may span texts."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for step in range(length):
        total = total * _MULTIPLIER + words[step : step + count]
    return mix(total)
