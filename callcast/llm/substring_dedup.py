"""Remove passages that stand in an earlier document too, wherever they begin.

Suffixes are ranked by growing prefixes until they are unique or reach the threshold length.
So that the whole corpus needn't be shuffled for each round, only some positions take part:
of the positions in each window of the threshold length, the one with the smallest hash. Equal
passages have these anchors in the same places. Round one sorts the anchors by the 16 bytes
at each, and by the whole text whose windows it stands for. Anchors that are unique drop out,
and equal ones are settled. Only anchors with equal bytes in differing surroundings, as at the
ends of a copied passage, go on to the last round, which compares each window on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callcast.llm.storage import stored
from callcast.llm.textbytes import extended, mix, prefix_sums, span_hashes, text_blocks, with_fields

GRAM = 16
"""Bytes that anchors are first ranked by; the threshold must be longer."""


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first and last window start, rank of the anchor, and of the run's text."""
    n = len(data)
    inside = np.zeros(n + 1, np.int32)
    long = np.diff(bounds) >= length
    inside[bounds[:-1][long]] += 1
    inside[bounds[1:][long] - length + 1] -= 1
    windows = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(windows):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums = prefix_sums(data)
    at = np.arange(n - GRAM + 1)
    names = span_hashes(sums, at, at + GRAM)
    least, where, size = (names >> np.uint64(32)).astype(np.uint32), at.astype(np.int32), 1
    width = length - GRAM + 1
    while size < width:
        step = min(size, width - size)
        right = least[step:] < least[:-step]
        least = np.where(right, least[step:], least[:-step])
        where = np.where(right, where[step:], where[:-step])
        size += step
    own = where[windows]
    new = np.append(True, (own[1:] != own[:-1]) | (np.diff(windows) > 1))
    first, last = windows[new], windows[np.append(new[1:], True)]
    own = own[new]
    return first, last, names[own], mix(span_hashes(sums, first, last + length) + (own - first).astype(np.uint64))


def _settle(name: np.ndarray, whole: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows an earlier document has in full, and which of the others must be compared in parts."""
    order = np.lexsort((doc, whole, name))
    n, w, d = name[order], whole[order], doc[order]
    new_name = np.append(True, n[1:] != n[:-1])[: len(n)]
    new_whole = new_name | np.append(True, w[1:] != w[:-1])[: len(n)]
    group = np.cumsum(new_name) - 1
    covered = d > d[np.flatnonzero(new_whole)][np.cumsum(new_whole) - 1]
    several = np.bincount(group, new_whole)[group] > 1 if len(n) else covered
    starts = np.flatnonzero(new_name)
    mixed = (np.minimum.reduceat(d, starts) < np.maximum.reduceat(d, starts))[group] if len(n) else covered
    out = np.empty((2, len(n)), bool)
    out[0, order], out[1, order] = covered, ~covered & several & mixed
    return out[0], out[1]


def share(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors that documents share, from rows in order of name, whole and id.

    Of the last name it holds only what later rows need: rows that may still turn out to be
    shared, which are all of one text or one document, or a few that show how the name's rows differ.
    """
    held, returned = [np.zeros(0, np.int64)] * 4, False
    for batch in batches:
        *columns, settled = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        known = len(held[0])
        name, whole, doc, at = rows = [np.append(h, c[~settled]) for h, c in zip(held, columns, strict=True)]
        covered, mixed = _settle(name, whole, doc)
        keep = covered | mixed
        if returned:
            keep[:known] = False
        out = [np.append(c[settled], r[keep]) for c, r in zip(columns, rows, strict=True)]
        state = np.append(settled[settled], covered[keep])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (out[2], out[3], out[0], state)], ["id", "at", "name", "settled"])
        if len(name):
            own = np.flatnonzero(name == name[-1])
            returned = bool(mixed[own].any())
            if returned:
                own = np.unique(own[[0, np.searchsorted(whole[own], whole[own[-1]]), doc[own].argmin(), doc[own].argmax()]])
            else:
                own = own[~covered[own]]
            held = [r[own] for r in rows]


def shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Anchors of ``docs`` (id, text) whose text other documents share: id, at, name, and whether it is settled."""

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, bounds in text_blocks(batch.column(1)):
                first, last, name, whole = anchors(data, bounds, length)
                text = np.searchsorted(bounds, first, "right") - 1
                doc = ids[row + text]
                settled, _ = _settle(name, whole, doc)
                at = (first - bounds[text]) * length + last - first
                columns = [name.view(np.int64), whole.view(np.int64), doc, at, settled]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["name", "whole", "id", "at", "settled"])

    ranked = docs.mapInArrow(rank, "name long, whole long, id long, at long, settled boolean")
    return ranked.repartition("name").sortWithinPartitions("name", "whole", "id").mapInArrow(share, "id long, at long, name long, settled boolean")


def compare(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows that an earlier document has too, from parts in order of name and id.

    Equal windows have the same name, so only the last name's windows are held, as hashes.
    """
    last, seen, least = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        name, ids, place, parts = batch.columns
        name = name.to_numpy()
        bounds = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset : parts.offset + len(parts) + 1].astype(np.int64)
        data = np.frombuffer(parts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds -= bounds[0]
        number = np.diff(bounds) - length + 1
        row = np.repeat(np.arange(len(parts)), number)
        step = np.arange(len(row)) - (np.cumsum(number) - number)[row]
        start = bounds[row] + step
        doc = ids.to_numpy()[row]
        hashes = span_hashes(prefix_sums(data), start, start + length) + name.view(np.uint64)[row]
        order = np.lexsort((doc, hashes))
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])
        first = order[new]
        own, earliest = hashes[first], doc[first]
        if name[0] == last:
            near = np.minimum(np.searchsorted(seen, own), len(seen) - 1)
            known = seen[near] == own
            earliest = np.where(known, np.minimum(earliest, least[near]), earliest)
        else:
            known = np.zeros(len(own), bool)
        found = order[doc[order] > earliest[np.cumsum(new) - 1]]
        yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array((place.to_numpy()[row] + step)[found] * length)], ["id", "at"])
        added = (name[row[first]] == name[-1]) & ~known
        if name[-1] == last:
            seen, least = np.append(seen, own[added]), np.append(least, earliest[added])
            order = np.argsort(seen, kind="stable")
            seen, least = seen[order], least[order]
        else:
            last, seen, least = name[-1], own[added], earliest[added]


def _repeated_windows(texts: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """Windows (id, at) of unsettled anchors that an earlier document has too."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, asked = batch.column(0).to_numpy(), batch.column(1), batch.column(2)
            for i in range(len(ids)):
                raw, at, name = texts[i].as_buffer(), asked[i].values.field("at"), asked[i].values.field("name")
                raw, place = memoryview(raw), at.to_numpy() // length
                parts = [raw[a : a + w + length].tobytes() for a, w in zip(place.tolist(), (at.to_numpy() % length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([name, pa.array(np.full(len(at), ids[i])), pa.array(place), pa.array(parts, pa.binary())], ["name", "id", "place", "part"])

    asked = marks.where("not settled").groupBy("id").agg(F.collect_list(F.struct("at", "name")).alias("asked"))
    parts = texts.join(asked, "id").mapInArrow(cut, "name long, id long, place long, part binary")
    return parts.repartition("name").sortWithinPartitions("name", "id").mapInArrow(lambda batches: compare(batches, length), "id long, at long")


def remove_repeats(docs: DataFrame, *, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte out of the texts that a ``length``-byte string of an earlier document covers.

    Earlier means a smaller integer key; matches never cross documents, overlap freely, and
    are judged on the input. Returns the key, n_bytes, n_removed, n_spans (runs of removed
    bytes) and kept, the other bytes, which may hold parts of characters. Null texts are
    empty. Documents with equal keys don't count as earlier than each other, and those without
    a key stay whole.
    """

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covers = batch.column(2)
            for row, end, data, bounds in text_blocks(batch.column(1)):
                own = covers[row:end]
                doc, at = np.asarray(own.value_parent_indices()), np.asarray(own.flatten())
                start = bounds[doc] + at // length
                edges = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + at % length + length, minlength=len(data) + 1)
                gone = np.cumsum(edges[: len(data)]) > 0
                opens = gone & np.append(True, ~gone[:-1])[: len(gone)]
                inner = bounds[1:-1][bounds[1:-1] < len(data)]
                opens[inner] = gone[inner]
                total = [np.append(0, np.cumsum(x))[bounds] for x in (gone, opens)]
                kept = pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer((bounds - total[0]).astype(np.int32)), pa.py_buffer(data[~gone])])
                sizes = {"n_bytes": np.diff(bounds), "n_removed": np.diff(total[0]), "n_spans": np.diff(total[1])}
                yield extended(batch.slice(row, end - row).select([0]), **sizes, kept=kept)

    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marks = stored(shared_anchors(rows.where("id is not null"), length), "shared-anchors")
    texts = rows.repartition("id")
    covers = marks.where("settled").select("id", "at").unionByName(_repeated_windows(texts, marks, length))
    covers = covers.groupBy("id").agg(F.collect_list("at").alias("covers"))
    joined = texts.join(covers, "id", "left").select("id", "text", F.coalesce("covers", F.array().cast("array<long>")).alias("covers"))
    fields = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())]
    return joined.mapInArrow(remove, with_fields(joined.select("id").schema, *fields)).withColumnRenamed("id", key)
