"""Drop lines that many documents share, such as licences, menus and footers.

Spark counts in how many documents each line stands. Lines that reach the limit go into a
sharded index: a minimal perfect hash with compact arrays of fingerprints and counts.
Documents probe these arrays, so neither their texts nor their lines are shuffled or joined.
Shards are handed out in groups of a bounded size; a larger index takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callcast.llm.perfect_hash import PerfectHash
from callcast.llm.storage import stored
from callcast.llm.textbytes import extended, text_blocks, with_fields

_BLANK = b" \t\n\x0b\x0c\r"
SHARD_LINES = 1 << 20


def _keys(text: bytes, min_chars: int) -> np.ndarray:
    """Hash of each line's key: stripped, A-Z in lower case. Lines with shorter keys get 0."""
    keys = [line.strip(_BLANK).lower() for line in text.split(b"\n")]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    short = [i for i, key in enumerate(keys) if len(key) < 4 * min_chars and len(key.decode()) < min_chars]
    hashes[short] = 0
    return hashes


def shared_lines(docs: DataFrame, *, min_docs: int = 10, min_chars: int = 1, text: str = "text") -> DataFrame:
    """Hashes (key) of the lines that stand in at least ``min_docs`` documents, and that number (docs)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0)):
                raw = data.tobytes()
                each = [np.unique(_keys(raw[a:b], min_chars)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                keys, docs = np.unique(np.concatenate(each), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys[keys > 0].view(np.int64)), pa.array(docs[keys > 0])], ["key", "docs"])

    counted = docs.select(text).mapInArrow(count, "key long, docs long")
    return counted.groupBy("key").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)


def build_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard of the lines' index: its number of lines and its arrays, serialized."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy().view(np.uint64)
        table_hash = PerfectHash.build(keys)
        slots = table_hash.slots(keys)
        prints, counts = np.empty(len(keys), np.uint64), np.empty(len(keys), np.uint32)
        prints[slots] = keys
        counts[slots] = np.minimum(table.column("docs").to_numpy(), (1 << 32) - 1)
        parts = [np.array([len(table_hash.sizes), *table_hash.sizes], np.uint64), *table_hash.bits, *(x.astype(np.uint64) for x in table_hash.ranks), prints]
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "lines": [len(keys)], "index": [np.concatenate(parts).tobytes() + counts.tobytes()]})

    return lines.groupBy(F.pmod("key", F.lit(shards)).alias("shard")).applyInArrow(build, "shard long, lines long, index binary")


class _Shard:
    def __init__(self, lines: int, index: bytes):
        words = np.frombuffer(index, np.uint64, (len(index) - 4 * lines) // 8)
        levels = int(words[0])
        sizes = words[1 : 1 + levels].astype(np.int64)
        cuts = 1 + levels + np.append(0, np.cumsum(np.tile(sizes // 64, 2)))
        arrays = [words[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.table = PerfectHash(sizes.tolist(), arrays[:levels], [x.astype(np.int64) for x in arrays[levels:]])
        self.prints = words[cuts[-1] :]
        self.counts = np.frombuffer(index, np.uint32, lines, len(index) - 4 * lines)

    def docs(self, keys: np.ndarray) -> np.ndarray:
        """Number of documents with each line; 0 for lines that aren't indexed."""
        slots = self.table.slots(keys)
        return np.where((slots >= 0) & (self.prints[slots] == keys), self.counts[slots], 0)


def drop_shared_lines(docs: DataFrame, *, min_docs: int = 10, min_chars: int = 1, text: str = "text", pass_bytes: int = 64 << 20, counted: DataFrame | None = None) -> DataFrame:
    """``docs`` without the lines whose key stands in at least ``min_docs`` documents.

    A line's key is the line without white space at its ends and with A-Z in lower case; keys
    of fewer than ``min_chars`` characters are kept. Other lines stay as they are. Adds
    n_lines, the lines before dropping, and n_dropped, in place of columns so called. A null
    or empty text is one empty line. Repeated rows count as documents of their own.
    ``pass_bytes`` bounds the part of the index that is sent to the tasks at once. Lines are
    counted in the documents of ``counted``, if given, and dropped from ``docs``.
    """
    lines = stored(shared_lines(docs if counted is None else counted, min_docs=min_docs, min_chars=min_chars, text=text), "shared-lines")
    shards = max(1, -(-lines.count() // SHARD_LINES))
    index = stored(build_index(lines, shards), "line-index")
    at_once = max(1, pass_bytes // (14 * SHARD_LINES))
    for first in range(0, shards, at_once):
        part = index.where(F.col("shard").between(first, first + at_once - 1)).collect()
        docs = _drop(docs if not first else stored(docs, "line-pass"), part, shards, min_chars, text, first > 0)
    return docs


def _drop(docs: DataFrame, part: list, shards: int, min_chars: int, text: str, again: bool) -> DataFrame:
    """One pass over the documents with some of the index's shards."""
    sent = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in part])

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {shard: _Shard(lines, data) for shard, lines, data in sent.value}
        for batch in batches:
            column = batch.schema.get_field_index(text)
            for row, end, data, bounds in text_blocks(batch.column(column)):
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                keys = [_keys(t, min_chars) for t in texts]
                n_lines = np.array([len(k) for k in keys])
                flat = np.concatenate(keys)
                home, shared = flat.view(np.int64) % shards, np.zeros(len(flat), bool)
                for shard, arrays in index.items():
                    own = np.flatnonzero((home == shard) & (flat > 0))
                    shared[own] = arrays.docs(flat[own]) > 0
                ends = np.cumsum(n_lines)
                gone = np.add.reduceat(shared, ends - n_lines, dtype=np.int64)
                for i in np.flatnonzero(gone):
                    keep = ~shared[ends[i] - n_lines[i] : ends[i]]
                    texts[i] = b"\n".join(compress(texts[i].split(b"\n"), keep))
                rows = batch.slice(row, end - row).set_column(column, text, pa.array(texts, pa.binary()).cast(pa.string()))
                if again:
                    n_lines = rows.column(rows.schema.get_field_index("n_lines"))
                    gone = gone + rows.column(rows.schema.get_field_index("n_dropped")).to_numpy()
                yield extended(rows, n_lines=n_lines, n_dropped=gone)

    schema = with_fields(docs.schema, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()))
    return docs.mapInArrow(drop, schema)
