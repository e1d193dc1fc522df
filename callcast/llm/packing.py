"""Pack documents into training sequences of a fixed number of tokens.

Best-fit packing is planned on the histogram of lengths, which has at most as many rows as a
sequence has tokens, so the plan is as quick for a billion documents as for a thousand. It
says which slots the first, second, ... piece of each length takes. Pieces find their slots by
joining on length and rank, and nothing but the histogram reaches the driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callcast.llm.storage import stored
from callcast.llm.textbytes import extended, text_blocks, with_fields
from callcast.llm.tokens import encoder

_PIECE = (
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("_part", T.IntegerType()),
    T.StructField("_rank", T.LongType()),
)


def cut_documents(docs: DataFrame, tokenizer: str, *, capacity: int = 2048, end_id: int = 0, text: str = "text") -> DataFrame:
    """Token ids of every document, with an end id, in pieces of at most ``capacity`` tokens.

    Only longer documents are cut: into full pieces after a first one that may be shorter.
    A null or empty text gives one piece that holds just the end id. The text column is
    dropped and the other columns are repeated for each piece; columns called piece, start,
    length or ids are replaced. ``ids`` holds unsigned 32-bit little-endian integers.
    ``_part`` and ``_rank`` number the pieces of each length within a task for ``assign_slots``.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = encoder(tokenizer), np.zeros(capacity + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column(batch.schema.get_field_index(text))):
                found, offsets = encode(data, bounds)
                ids = np.insert(found, offsets[1:], end_id).astype("<u4")
                begins = offsets + np.arange(len(offsets))
                sizes = np.diff(begins)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(end - row), pieces)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                stop = sizes[doc] - (pieces[doc] - 1 - number) * capacity
                start = np.maximum(stop - capacity, 0)
                length = stop - start
                order = np.argsort(length, kind="stable")
                first = np.searchsorted(length[order], length[order])
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - first
                rank += seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                ends = np.append(0, np.cumsum(length) * 4).astype(np.int32)
                payload = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                rows = batch.slice(row, end - row).drop_columns([text]).take(pa.array(doc))
                yield extended(rows, piece=number.astype(np.int32), start=start, length=length, ids=payload, _part=np.full(len(doc), part, np.int32), _rank=rank)

    schema = with_fields(docs.schema, *_PIECE)
    return docs.mapInArrow(cut, T.StructType([f for f in schema.fields if f.name != text]))


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, first rank, number, first sequence, offset): that many pieces of
    the length, from that rank on, stand at the offset in consecutive sequences.
    """
    runs, used = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> ranges of sequences
    free: list[int] = []

    def leave(space: int, first: int, number: int) -> None:
        if space and number:
            if space not in room:
                room[space] = []
                insort(free, space)
            room[space].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left and (at := bisect_left(free, length)) < len(free):
            space = free[at]
            first, number = room[space].pop()
            if not room[space]:
                del room[space], free[at]
            taken = min(number, left)
            runs.append((length, rank, taken, first, capacity - space))
            leave(space, first + taken, number - taken)
            leave(space - length, first, taken)
            rank, left = rank + taken, left - taken
        each = capacity // length
        for number, filled in ((left // each, each), (1, left % each)):
            if number and filled:
                for k in range(filled):
                    runs.append((length, rank, number, used, k * length))
                    rank += number
                leave(capacity - filled * length, used, number)
                used += number
    return runs


def assign_slots(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of ``cut_documents``.

    Every token of a sequence before its end is taken, without gaps. An empty table stays
    empty. A length that a third of all pieces share is ranked in each task on its own.
    """
    pieces = stored(pieces, "pieces")
    by_task = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    runs = np.array(plan_slots(counts, capacity), np.int64).reshape(-1, 5)
    slots = pieces.sparkSession.createDataFrame(pa.table(list(runs.T.copy()), ["length", "_first", "_number", "_sequence", "_offset"]))
    ranked = pieces.join(by_task, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    within = (ranked["_rank"] >= slots["_first"]) & (ranked["_rank"] < slots["_first"] + slots["_number"])
    return (
        ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & within)
        .withColumns({"sequence_id": F.col("_sequence") + F.col("_rank") - F.col("_first"), "offset": F.col("_offset")})
        .drop(slots["length"])
        .drop("_part", "_rank", "_before", "_first", "_number", "_sequence", "_offset")
    )
