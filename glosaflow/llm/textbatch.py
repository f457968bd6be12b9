"""Texts of an Arrow batch as byte arrays: words, hashes and sums per text, without loops.

A batch is cut into slices whose arrays fit the processor's cache, so memory stays
bounded however many rows a batch has; a text is never cut. Words are runs of bytes other
than the six ASCII white-space characters, so they agree with the pattern
``[^\\x20\\x09-\\x0D]+`` over characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_WORDLIKE = bytes(c not in b" \t\n\r\v\f" for c in range(256))


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) per slice; a null text is empty."""
    filled = pc.fill_null(texts, "").cast(pa.large_binary())
    if len(filled) == 0:
        return
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(filled):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(filled))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def wordlike(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    return np.frombuffer(data.tobytes().translate(_WORDLIKE), bool)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word, in order; a word never crosses two texts."""
    inside = wordlike(data)
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    before[offsets] = after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def windows(data: np.ndarray, width: str) -> np.ndarray:
    """The integer of type ``width`` that starts at each byte, as if zeros followed the data."""
    size = np.dtype(width).itemsize
    return np.ndarray(len(data), width, data.tobytes() + bytes(size), strides=(1,))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty byte range, equal for equal bytes on every machine."""
    eight, left, at = windows(data, "<u8"), ends - starts, starts
    hashes, open_ones = mixed(left), np.arange(len(starts))
    while len(open_ones):
        part = eight[at]
        short = left < 8
        part[short] &= (np.uint64(1) << (8 * left[short]).astype(np.uint64)) - np.uint64(1)
        hashes[open_ones] = mixed(hashes[open_ones] ^ part)
        more = left > 8
        open_ones, at, left = open_ones[more], at[more] + 8, left[more] - 8
    return hashes


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit integers from any integers, one to one."""
    values = values.astype(np.uint64)
    values += np.uint64(0x9E3779B97F4A7C15)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(29)
    return values


def sums(rows: np.ndarray, count: int, values: np.ndarray | None = None) -> np.ndarray:
    """Per row of a slice, how many ``rows`` entries it has, or the sum of their ``values``."""
    return np.bincount(rows, weights=values, minlength=count)
