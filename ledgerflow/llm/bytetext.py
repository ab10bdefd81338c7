"""Vectorised views of text columns as UTF-8 bytes: words, hashes, blocks.

Tasks receive Arrow batches; the text column's buffer is read in place and
worked on with numpy, a few megabytes at a time, so memory stays small however
many rows a batch holds. Words are maximal runs of bytes other than the ASCII
white space (0x20 and 0x09 to 0x0D); these bytes never occur inside another
UTF-8 character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
SECTION_BYTES = 1 << 19
_SEED = 20240229
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Block:
    """Consecutive rows of a batch: their bytes, joined, and each row's bounds."""

    first_row: int
    data: np.ndarray  # uint8
    bounds: np.ndarray  # int64, one more than rows

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@lru_cache(maxsize=1)
def _malloc_trim() -> Callable[[int], int] | None:
    return getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_free_memory() -> None:
    """Return freed memory to the machine, where the C library can.

    Python workers live on between tasks, and an executor's other steps lack what they hold.
    """
    if trim := _malloc_trim():
        trim(0)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of at most ``limit`` bytes (or one row). Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop
    release_free_memory()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a splitmix finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=3)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    tables = []
    for base in (_MULTIPLIER, inverse):
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


class RangeHashes:
    """64-bit hashes of any byte range, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        size = SECTION_BYTES if len(data) < SECTION_BYTES else max(BLOCK_BYTES, 1 << int(len(data)).bit_length())
        self._powers, self._inverse = _powers(size + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values()[data] * self._powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


@dataclass
class Words:
    starts: np.ndarray
    ends: np.ndarray
    row_bounds: np.ndarray  # index of each row's first word, one more than rows


def words_of(block: Block) -> Words:
    solid = ~IS_SPACE[block.data]
    first = np.zeros(len(solid) + 1, dtype=bool)
    first[block.bounds] = True
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | first[1:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | first[1:-1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.bounds))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """Each word's hash in ``data``. Sections are hashed one by one: the sums take 8 bytes for each byte of text."""
    hashes = np.empty(len(words.starts), dtype=np.uint64)
    first = 0
    while first < len(hashes):
        begin = words.starts[first]
        stop = max(int(np.searchsorted(words.ends, begin + SECTION_BYTES)), first + 1)
        section = RangeHashes(data[begin : words.ends[stop - 1]])
        hashes[first:stop] = section.of(words.starts[first:stop] - begin, words.ends[first:stop] - begin)
        first = stop
    return hashes


def shingle_sets(block: Block, size: int = 5) -> list[np.ndarray]:
    """Each row's distinct word shingles as sorted 64-bit hashes, A-Z lower-cased.

    A row with fewer than ``size`` words has one shingle, its whole word
    sequence; a row without words has none.
    """
    words = words_of(block)
    hashes = word_hashes(LOWER[block.data], words)
    joined = np.zeros(max(len(hashes) - size + 1, 0), dtype=np.uint64)
    for place in range(size):
        joined = joined * _MULTIPLIER + hashes[place : place + len(joined)]
    joined = mix(joined)
    result = []
    for lo, hi in zip(words.row_bounds[:-1].tolist(), words.row_bounds[1:].tolist(), strict=True):
        if hi - lo >= size:
            own = np.sort(joined[lo : hi - size + 1])
            result.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif hi > lo:
            powers = _powers(SECTION_BYTES + 1)[0][: hi - lo]
            result.append(mix(np.sum(hashes[lo:hi] * powers, keepdims=True) + np.uint64(hi - lo)))
        else:
            result.append(np.zeros(0, dtype=np.uint64))
    return result
