"""Write token ids as raw binary shards with constant-time access by document key.

Documents are sorted by key over all shards. A shard is two files: the ids of its documents,
one after another, and an index. An id takes two bytes if all ids of the vocabulary fit in
them, else four. The index has a minimal perfect hash of the keys, and in
each slot a fingerprint, to recognise keys that are absent, and the document's place.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callcast.llm.perfect_hash import PerfectHash
from callcast.llm.storage import open_folder
from callcast.llm.textbytes import mix, text_blocks
from callcast.llm.tokens import encoder

READ_TOKENS = 1 << 20


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, *, end_id: int, key: str = "doc_id", text: str = "text") -> list[dict]:
    """Encode every document, append ``end_id`` and write the shards into ``folder``.

    Keys are integers. A null text has just the end id. Documents without a key stand first
    and can only be read in order; of documents with equal keys the index finds the first.
    Returns the shards in key order: name, first and last key, documents, tokens, and the
    number of tokens in earlier shards. ``folder`` must be visible to all executors. A task
    that runs again replaces its own files.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, name = encoder(tokenizer), f"shard-{TaskContext.get().partitionId():07d}"
        width = 2 if max(encode.top, end_id) < 1 << 16 else 4
        files, path = open_folder(folder)
        files.create_dir(path)
        attempt = f"{path}/.{name}-{uuid.uuid4().hex}"
        keys, sizes = [], []
        with files.open_output_stream(f"{attempt}.bin") as out:
            for batch in batches:
                keys.append(batch.column(0))
                for _, _, data, bounds in text_blocks(batch.column(1)):
                    ids, offsets = encode(data, bounds)
                    out.write(np.insert(ids, offsets[1:], end_id).astype(f"<u{width}").tobytes())
                    sizes.append(np.diff(offsets) + 1)
        if not sizes:
            files.delete_file(f"{attempt}.bin")
            return
        found = pa.chunked_array(keys).combine_chunks()
        content = _index(found, np.concatenate(sizes), width)
        with files.open_output_stream(f"{attempt}.idx") as out:
            out.write(content)
        for end in ("bin", "idx"):
            files.move(f"{attempt}.{end}", f"{path}/{name}.{end}")
        known = found.drop_null()
        yield pa.RecordBatch.from_pydict({
            "name": [name], "first": [known[0].as_py() if len(known) else None], "last": [known[-1].as_py() if len(known) else None],
            "documents": [len(found)], "tokens": [int(sum(x.sum() for x in sizes))],
        })

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    shards, before = [], 0
    for row in sorted(ordered.mapInArrow(write, "name string, first long, last long, documents long, tokens long").collect()):
        shards.append(row.asDict() | {"before": before})
        before += row["tokens"]
    return shards


def _index(keys: pa.Array, sizes: np.ndarray, width: int) -> bytes:
    """The index file: keys and places in order, and the slots of the perfect hash."""
    missing, values = keys.null_count, keys.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
    distinct, first = np.unique(values.view(np.uint64), return_index=True)
    table = PerfectHash.build(distinct)
    slots = table.slots(distinct)
    prints, places = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
    prints[slots] = _fingerprint(distinct)
    places[slots] = missing + first
    levels = {f"{kind}{i}": x for kind, xs in (("bits", table.bits), ("ranks", table.ranks)) for i, x in enumerate(xs)}
    out = io.BytesIO()
    np.savez(out, width=width, missing=missing, keys=values, starts=np.append(0, np.cumsum(sizes)), prints=prints, places=places, sizes=np.array(table.sizes, np.int64), **levels)
    return out.getvalue()


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One shard's index, with access to its ids by key or by place."""

    def __init__(self, folder: str, name: str):
        self.files, path = open_folder(folder)
        self.path = f"{path}/{name}.bin"
        with self.files.open_input_file(f"{path}/{name}.idx") as source:
            index = np.load(io.BytesIO(source.read()))
            self.width, self.missing, self.keys, self.starts = int(index["width"]), int(index["missing"]), index["keys"], index["starts"]
            self.prints, self.places = index["prints"], index["places"]
            sizes = index["sizes"].tolist()
            self.table = PerfectHash(sizes, *([index[f"{kind}{i}"] for i in range(len(sizes))] for kind in ("bits", "ranks")))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Places of the documents with these keys; -1 for keys that the shard doesn't hold."""
        keys = np.asarray(keys, np.int64).view(np.uint64)
        slots = self.table.slots(keys)
        held = slots >= 0
        held[held] = self.prints[slots[held]] == _fingerprint(keys[held])
        return np.where(held, self.places[slots] if len(self.places) else -1, -1)

    def read(self, first: int, end: int) -> np.ndarray:
        """Ids of the documents from place ``first`` up to ``end``."""
        with self.files.open_input_file(self.path) as source:
            source.seek(int(self.starts[first]) * self.width)
            ids = source.read(int(self.starts[end] - self.starts[first]) * self.width)
        return np.frombuffer(ids, f"<u{self.width}").astype("<u4", copy=False)


def read_token_files(spark: SparkSession, folder: str, shards: list[dict]) -> DataFrame:
    """Every document from the files: key, start (tokens before it in all shards), n_tokens, ids.

    ``ids`` holds unsigned 32-bit little-endian integers, the end id included. Documents are
    found by their keys through the index.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                shard = Shard(folder, name)
                places = np.arange(shard.missing + len(shard.keys))
                found = shard.find(shard.keys)
                repeated = np.append(False, shard.keys[1:] == shard.keys[:-1]) if len(found) else np.zeros(0, bool)
                places[shard.missing :] = np.where(repeated, places[shard.missing :], found)
                keys = pa.concat_arrays([pa.nulls(shard.missing, pa.int64()), pa.array(shard.keys)])
                at = 0
                while at < len(places):
                    end = max(at + 1, int(np.searchsorted(shard.starts, shard.starts[at] + READ_TOKENS, "right")) - 1)
                    begins, ends = shard.starts[places[at:end]], shard.starts[places[at:end] + 1]
                    offsets = np.append(0, np.cumsum(ends - begins) * 4).astype(np.int32)
                    ids = pa.Array.from_buffers(pa.binary(), end - at, [None, pa.py_buffer(offsets), pa.py_buffer(shard.read(at, end))])
                    yield pa.RecordBatch.from_arrays([keys[at:end], pa.array(before + begins), pa.array(ends - begins), ids], ["key", "start", "n_tokens", "ids"])
                    at = end

    names = spark.createDataFrame([(s["name"], s["before"]) for s in shards], "name string, before long")
    return names.mapInArrow(read, "key long, start long, n_tokens long, ids binary")
