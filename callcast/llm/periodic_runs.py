"""Find passages that repeat back to back, as in looping text or stuck templates.

A dictionary of basic factors names every passage of 1, 2, 4, ... words: equal passages get
equal names, made from the names of their halves. Where the same passage stands again within
twice its length, the copies form an arithmetic progression, and its step is a period. A run
of places with the same step is a periodic run that can't be extended on either side. Each
length proposes the periods from half of it up to itself, so no run is found twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from callcast.llm.textbytes import SPACE, extended, mix, owners, prefix_sums, span_hashes, text_blocks, with_fields, word_spans

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _equal_passages(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For lengths 1, 2, 4, ...: that length, places whose passage stands again later, and how far on.

    A passage is named by its first place. Only places whose passage isn't unique take part
    in the next length, so text without repeats costs one sort.
    """
    n, length = len(symbols), 1
    at = np.argsort(symbols, kind="stable")
    values, names = symbols[at], np.arange(n)
    while len(at):
        new = np.append(True, values[1:] != values[:-1])
        first = np.flatnonzero(new)
        names[at] = np.repeat(at[first], np.diff(np.append(first, len(at))))
        again = np.flatnonzero(~new[1:])
        yield length, at[again], at[again + 1] - at[again]
        at = at[~(new & np.append(new[1:], True))]
        inside = at + length < n
        at, cut = at[inside], at[~inside]
        values = names[at] * n + names[at + length]
        names[cut] = cut
        order = np.argsort(values, kind="stable")
        at, values, length = at[order], values[order], 2 * length


def periodic_runs(symbols: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all maximal periodic runs, by start and then period."""
    found = [np.zeros((3, 0), np.int64)]
    for length, at, step in _equal_passages(symbols):
        near = (2 * step > length) & (step <= length)
        order = np.argsort(at[near])
        at, step = at[near][order], step[near][order]
        new = np.append(True, (np.diff(at) != 1) | (np.diff(step) != 0))[: len(at)]
        start, period = at[new], step[new]
        found.append(np.stack([start, at[np.append(new[1:], True)[: len(at)]] - start + length + period, period]))
    start, size, period = np.concatenate(found, axis=1)
    chosen = np.flatnonzero(size >= np.maximum(min_length, min_repeats * period))
    chosen = chosen[np.lexsort((period[chosen], start[chosen]))]
    return start[chosen], size[chosen], period[chosen]


def _repeated(start: np.ndarray, size: np.ndarray, period: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words stand in a run after its first period."""
    edges = np.bincount(start + period, minlength=n + 1) - np.bincount(start + size, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, with one blank between them."""
    words, doc = np.flatnonzero(kept), owners(first)[kept]
    follows = np.append(doc[1:] == doc[:-1], False)[: len(doc)]
    stops = ends[words] + follows  # A word that another one follows has white space behind it.
    out = data.copy()
    out[ends[words[follows]]] = 0x20
    edges = np.bincount(starts[words], minlength=len(data) + 1) - np.bincount(stops, minlength=len(data) + 1)
    sizes = np.bincount(doc, stops - starts[words], len(first) - 1).astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out[np.cumsum(edges[:-1]) > 0])])


def collapse_runs(docs: DataFrame, *, min_length: int = 6, min_repeats: int = 4, text: str = "text") -> DataFrame:
    """Add every document's periodic runs of words, and its text with each of them cut to one period.

    Words are runs without white space, numbered from 0. A run is a stretch of at least
    ``min_length`` words and ``min_repeats`` times its smallest period that can't be extended.
    New columns, in place of any so called: ``runs``, structs of start, length and period by
    start and then period; ``strongest``, the run with the most repeats of its period (the first
    of equals; null without runs); ``collapsed``, the words that no run repeats, joined by blanks.
    Null and empty texts have no words, no runs and an empty ``collapsed``. Whole texts are
    searched, each in one task and in time almost in proportion to its length.
    """
    kind = pa.struct([(f.name, pa.int64()) for f in _RUN])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column(batch.schema.get_field_index(text))):
                starts, ends, first = word_spans(data, bounds, ~SPACE)
                doc = owners(first)
                words = span_hashes(prefix_sums(data), starts, ends)
                start, size, period = periodic_runs(words ^ mix(doc.astype(np.uint64) + np.uint64(1)), min_length, min_repeats)
                own = doc[start]
                collapsed = _joined(data, starts, ends, first, ~_repeated(start, size, period, len(words)))
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[own], size, period)], fields=list(kind))
                order = np.lexsort((period, start, -size / period, own))
                top = np.searchsorted(own, np.arange(end - row))
                some = np.bincount(own, minlength=end - row) > 0
                best = runs.take(pa.array(order[np.minimum(top, max(len(order) - 1, 0))] if len(order) else top, mask=~some))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(end - row + 1)), pa.int32()), runs)
                yield extended(batch.slice(row, end - row), runs=lists, strongest=best, collapsed=collapsed)

    fields = (T.StructField("runs", T.ArrayType(_RUN)), T.StructField("strongest", _RUN), T.StructField("collapsed", T.StringType()))
    return docs.mapInArrow(find, with_fields(docs.schema, *fields))
