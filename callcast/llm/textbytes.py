"""Vectorized helpers on the UTF-8 bytes of Arrow text columns.

A block is a run of whole texts from one Arrow batch: their concatenated bytes and the
offsets between them. Working on blocks of a megabyte keeps the temporary arrays
small, however long a batch is; a single longer text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 50_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
"""White space that separates words: blank, tab, line feed, vertical tab, form feed, return."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
"""Lower-cases A-Z and leaves every other byte."""

WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
"""Digits, letters a-z and all characters outside ASCII; for lower-cased text."""

_FACTOR = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows; null texts count as empty."""
    if not pa.types.is_string(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), row + BLOCK_TEXTS, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def look(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[data]`` for a table of 256 one-byte values, at the speed of a byte translation."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def word_spans(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of word bytes, and the index of each text's first word.

    Words never cross texts. The last array has one entry more than there are texts.
    """
    inside = look(is_word, data)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        factor = _FACTOR if name == "up" else pow(_FACTOR, -1, 1 << 64)
        values = np.full(max(n, BLOCK_BYTES + 1), factor, np.uint64)
        values[0] = 1
        _powers[name] = np.cumprod(values, dtype=np.uint64)
    return _powers[name][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of the bytes, from which ``span_hashes`` takes differences."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans: equal bytes give equal hashes wherever they stand."""
    down = _power("down", len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def owners(first: np.ndarray) -> np.ndarray:
    """Index of the text that each element belongs to, from the texts' first elements."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def with_fields(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    """``schema`` plus ``fields``; a field takes the place of a column of the same name, in any case."""
    new = {f.name.lower() for f in fields}
    return T.StructType([f for f in schema.fields if f.name.lower() not in new] + list(fields))


def extended(batch: pa.RecordBatch, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """The batch laid out as ``with_fields`` says, with the new columns' values."""
    new = {k.lower() for k in columns}
    kept = [i for i, name in enumerate(batch.schema.names) if name.lower() not in new]
    arrays = [batch.column(i) for i in kept] + [v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, [batch.schema.names[i] for i in kept] + list(columns))
