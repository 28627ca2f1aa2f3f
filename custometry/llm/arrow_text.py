"""Fast passes over Arrow text columns with numpy, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that part words: space and tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every byte with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Block(NamedTuple):
    """Consecutive pieces of texts: piece i is data[bounds[i]:bounds[i + 1]] of row rows[i]."""

    data: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray


def text_blocks(column: pa.Array, size: int = 1 << 18) -> Iterator[Block]:
    """The UTF-8 bytes of a string column in blocks of about ``size`` bytes.

    Longer texts are cut between words, always at the same places, so memory
    stays small whatever the texts are; blocks of empty texts only are left out. Nulls
    must have been replaced before.
    """
    column = column.cast(pa.large_string())
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    text = column.buffers()[2]
    text = np.frombuffer(text, np.uint8) if text is not None and text.size else np.zeros(0, np.uint8)
    bounds, rows = [int(ends[0])], []
    for row in range(len(column)):
        start, end = int(ends[row]), int(ends[row + 1])
        while end - start > size:
            cut = start + size
            while cut < end:
                spaces = np.flatnonzero(IS_SPACE[text[cut:cut + size]])
                if len(spaces):
                    cut += int(spaces[0])
                    break
                cut += size
            cut = min(cut, end)
            bounds.append(cut)
            rows.append(row)
            start = cut
        if start < end or start == int(ends[row]):
            bounds.append(end)
            rows.append(row)
    bounds, rows = np.array(bounds), np.array(rows)
    first = 0
    while first < len(rows):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, len(rows))
        if bounds[last] > bounds[first]:
            yield Block(text[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], rows[first:last])
        first = last


def sum_pieces(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one per byte or word) over each piece; 0 for empty ones."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], axis=0)
    return out


_BASE = 0x5851F42D4C957F2D
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64, endpoint=False)[LOWER]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word of a block, and the piece it lies in.

    A word's hash is a polynomial of its bytes, taken from running sums over the
    block, so the time doesn't depend on the number of words.
    """
    inside = ~IS_SPACE[block.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = block.bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    terms = _BYTE_VALUES[block.data] * _powers(len(inside), _BASE)
    sums = np.cumsum(terms)
    sums = sums[ends] - sums[begins] + terms[begins]
    hashes = mix64(sums * _powers(len(inside), pow(_BASE, -1, 2**64))[begins] + (ends - begins).astype(np.uint64))
    return hashes, np.searchsorted(block.bounds, begins, "right") - 1


def row_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a whole column in order, and the bounds of each row's words."""
    found, counts = [np.zeros(0, np.uint64)], np.zeros(len(column) + 1, np.int64)
    for block in text_blocks(column):
        hashes, piece = word_hashes(block)
        found.append(hashes)
        counts[1:] += np.bincount(block.rows[piece], minlength=len(column))
    return np.concatenate(found), np.cumsum(counts)
