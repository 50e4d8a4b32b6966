"""Reading text columns as byte arrays inside Arrow tasks.

The operators that look at every character work on numpy views of Arrow buffers. `text_blocks`
cuts a column into blocks of bounded size, so memory in a task follows the block and not the Arrow
batch; a document longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_RANDOM = np.random.default_rng(20240101)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


@dataclass
class Block:
    """Rows ``first`` to ``last`` (exclusive) of a column; row i is data[ends[i]:ends[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    ends: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of consecutive rows in UTF-8; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    rows = len(column)
    if not rows:
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, "right")) - 1)
        yield Block(first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def rows_where(docs: DataFrame, chosen: Callable[[pa.Array], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text ``chosen`` marks True, all columns unchanged, in one pass."""

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(chosen(batch.column(text_col)), pa.bool_()))

    return docs.mapInArrow(filtered, docs.schema)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of a block: byte range, 64-bit hash and row of each, and where each row's begin."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    row_starts: np.ndarray


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:stop] for each span; equal bytes hash alike anywhere."""
    powers = np.cumprod(np.full(len(data) + 1, _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(data) + 1, _BASE_INVERSE, np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))


def words_of(block: Block) -> Words:
    """Lower-cased (A-Z) runs of anything but ASCII white space; no word spans two rows."""
    data = lower_ascii(block.data)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES[data]
    starts_here = inside[1:] & ~inside[:-1]
    cuts = block.ends[:-1]
    cuts = cuts[cuts < len(data)]
    starts_here[cuts] |= inside[1:][cuts]
    stops_here = inside[:-1] & ~inside[1:]
    stops_here[cuts] |= inside[:-1][cuts]
    starts, stops = np.flatnonzero(starts_here), np.flatnonzero(stops_here)
    row_starts = np.searchsorted(starts, block.ends)
    row_starts[-1] = len(starts)
    rows = np.repeat(np.arange(len(row_starts) - 1), np.diff(row_starts))
    return Words(starts, stops, span_hashes(data, starts, stops), rows, row_starts)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each row's begin.

    A row of fewer words has its whole sequence as its only shingle; a row without words has none.
    """
    counts = np.diff(words.row_starts)
    found = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    ends = np.append(0, np.cumsum(found))
    at = np.repeat(words.row_starts[:-1], found) + np.arange(ends[-1]) - np.repeat(ends[:-1], found)
    stop = np.repeat(words.row_starts[1:], found)
    hashes = np.zeros(len(at), np.uint64)
    for offset in range(size):
        held = at + offset < stop
        word = words.hashes[np.minimum(at + offset, max(len(words.hashes) - 1, 0))] if len(at) else hashes
        hashes = np.where(held, mixed(hashes * np.uint64(3) + word + np.uint64(offset)), hashes)
    return hashes, ends
