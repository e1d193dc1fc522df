"""Join documents whose sets of word n-grams are nearly equal, by Jaccard similarity.

The join is a sparse matrix product: document by n-gram, times its transpose, gives the
overlap of every pair. Only blocks that can hold a pair over the threshold are multiplied.
A document's n-grams are dealt by hash to slightly more parts than two linked sets of its size
can differ in. A set with more filled parts than that has one that no difference touches, so it
has a part in common with every linked set. Sets with fewer filled parts are also looked up by
their n-grams with the smallest hashes, of which two linked sets share at least one.
Documents that share a part, directly or through others, make a block. Equal sets take part once.
Passages that many texts share can chain a large block together. Its documents first compare
sketches with those that have a part in common, which rules out nearly all pairs that aren't linked.
Sketches grow with the sets, as those of long texts would rule out nothing otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callcast.llm.components import connected_components
from callcast.llm.storage import stored
from callcast.llm.textbytes import LOWER, SPACE, extended, look, mix, owners, prefix_sums, span_hashes, text_blocks, with_fields, word_spans

TILE = 1024
"""Documents of a block that are multiplied with as many others at once."""

COLUMNS, ROWS = 2048, 256
"""N-grams that are multiplied at once, and documents whose products are compared at once."""

GRAMS = 1 << 19
"""N-grams of a tile, roughly, that are looked up in each other at once."""

PAIRED = 100_000
"""Rows of signatures that are paired at once, unless a single part has more."""

SKETCH = 2048
"""Least bits of a set's sketch: for each, whether an odd number of the set's n-grams falls on it."""

MARKS = 1 << 18
"""Rows, of 64 marks each, that the broadcast table of ``_possible`` can have at most."""

_EDGES = [1]
while _EDGES[-1] < 1 << 40:
    _EDGES.append(max(_EDGES[-1] + 1, _EDGES[-1] * 7 // 5))
_EDGES = np.array(_EDGES)
"""Lower bounds of the size classes of sets."""


def ngram_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, and where each text's begin.

    Words are runs without white space, A-Z in lower case. A text of fewer words than ``size``
    has them all as its one n-gram; a text without words has none.
    """
    data = look(LOWER, data)
    starts, ends, first = word_spans(data, bounds, ~SPACE)
    words = span_hashes(prefix_sums(data), starts, ends)
    number = np.diff(first)
    grams = np.maximum(number - size + 1, np.minimum(number, 1))
    doc = np.repeat(np.arange(len(number)), grams)
    at = first[doc] + np.arange(len(doc)) - (np.cumsum(grams) - grams)[doc]
    hashes = np.zeros(len(doc), np.uint64)
    for step in range(size):
        inside = at + step < first[doc + 1]
        hashes[inside] = mix(hashes[inside] + words[at[inside] + step] + np.uint64(step + 1))
    order = np.argsort(hashes)
    order = order[np.argsort(doc[order].astype(np.uint16), kind="stable")]
    hashes, doc = hashes[order], doc[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))[: len(doc)]
    return hashes[new], np.searchsorted(doc[new], np.arange(len(number) + 1))


LEAST_THRESHOLD = 5 / 7
"""Sets of neighbouring size classes are compared; less similar ones could be further apart."""


def _parts(hashes: np.ndarray, first: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the sets' parts, the set of each, and a signature of each whole set."""
    sizes = np.diff(first)
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64))
    whole = mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64))
    own = np.searchsorted(_EDGES, sizes, "right") - 1
    out, sets, sparse = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(len(sizes), bool)
    for kind, chosen in ((own, sizes > 0), (own + 1, (sizes > 0) & (sizes >= np.floor(threshold * _EDGES[own + 1])))):
        differ = (2 * (_EDGES[kind + 1] - 1) * (1 - threshold) / (1 + threshold) + 1e-6).astype(np.int64)
        parts = np.where(differ > 0, differ + 2 + differ // 4, 1)
        doc = np.repeat(np.arange(len(sizes)), np.where(chosen, sizes, 0))
        at = np.flatnonzero(chosen[owners(first)])
        part = ((hashes[at] >> np.uint64(32)) * parts[doc].astype(np.uint64)) >> np.uint64(32)
        begins = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (doc[1:] != doc[:-1]))[: len(at)])
        sparse |= chosen & (np.bincount(doc[begins], minlength=len(sizes)) <= differ)
        if not len(begins):
            continue
        ends = at[np.append(begins[1:], len(at)) - 1] + 1
        label = mix(kind[doc[begins]].astype(np.uint64) << np.uint64(32) | part[begins])
        out.append(mix(sums[ends] - sums[at[begins]] + label))
        sets.append(doc[begins])
    number = np.where(sparse, sizes - np.ceil(threshold * sizes - 1e-6).astype(np.int64) + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), number)
    least = first[doc] + np.arange(len(doc)) - (np.cumsum(number) - number)[doc]
    return np.concatenate([*out, mix(~hashes[least])]), np.concatenate([*sets, doc]), whole


def _whole_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows in order of the first, in runs of about ``PAIRED`` that don't cut a value of it."""
    held, rows = [], 0
    for batch in batches:
        part = batch.column(0).to_numpy()
        cut = int(np.searchsorted(part, part[-1])) if len(part) else 0
        if cut and rows + cut >= PAIRED:
            yield [c.to_numpy() for c in pa.Table.from_batches([*held, batch.slice(0, cut)]).columns]
            held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows += len(batch)
    if rows:
        yield [c.to_numpy() for c in pa.Table.from_batches(held).columns]


def pair_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs from signatures (part, whole, id) in that order; holds little more than the rows of one part."""
    for part, whole, ids in _whole_parts(batches):
        new_part = np.append(True, part[1:] != part[:-1])[: len(part)]
        new_set = new_part | np.append(True, whole[1:] != whole[:-1])[: len(part)]
        first_of_set = ids[np.flatnonzero(new_set)][np.cumsum(new_set) - 1]
        first_of_part = ids[np.flatnonzero(new_part)][np.cumsum(new_part) - 1]
        same = (part == whole) & (ids != first_of_set)
        near = (part != whole) & new_set & ~new_part
        group = np.cumsum(new_part) - 1
        sums = np.append(np.uint64(0), np.cumsum(np.where(new_set, mix(ids.view(np.uint64)), np.uint64(0)), dtype=np.uint64))
        bounds = np.append(np.flatnonzero(new_part), len(part))
        members = mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)[group]
        columns = ((same, first_of_set, 1, np.zeros_like(members)), (near, first_of_part, 0, members))
        pairs = np.unique(np.concatenate([np.stack([ids[m], f[m], np.full(m.sum(), k), g[m]], 1) for m, f, k, g in columns]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(pairs[:, 2] > 0), pa.array(pairs[:, 3])], ["a", "b", "same", "shared"])


def candidate_pairs(docs: DataFrame, *, size: int = 3, threshold: float = 0.9) -> DataFrame:
    """Pairs a, b of ids in ``docs`` (id, text): equal sets (same), or different ones with a part in common.

    Each document is paired with the smallest id only; all with the same ``shared`` have a part in common.
    """

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, end, data, bounds in text_blocks(batch.column(1)):
                parts, sets, whole = _parts(*ngram_sets(data, bounds, size), threshold)
                own = ids[row:end]
                order = np.lexsort((own, whole))
                first = order[np.append(True, whole[order][1:] != whole[order][:-1])]
                once = np.isin(sets, first)
                filled = np.unique(sets)
                columns = [np.concatenate(x) for x in ((parts[once], whole[filled]), (whole[sets[once]], whole[filled]), (own[sets[once]], own[filled]))]
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], ["part", "whole", "id"])

    signed = docs.mapInArrow(sign, "part long, whole long, id long")
    return signed.repartition("part").sortWithinPartitions("part", "whole", "id").mapInArrow(pair_up, "a long, b long, same boolean, shared long").distinct()


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Size and sketch of the n-gram set of every document.

    A sketch has the least power of two of bits, from ``SKETCH``, that isn't below the set's size.
    """

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column(1)):
                hashes, first = ngram_sets(data, bounds, size)
                sizes = np.diff(first)
                widths = np.maximum(SKETCH, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
                begins, doc = np.append(0, np.cumsum(widths)), owners(first)
                bits, number = np.unique(begins[doc] + (hashes % widths[doc].astype(np.uint64)).astype(np.int64), return_counts=True)
                bits = bits[number % 2 == 1]
                out = np.zeros(begins[-1] // 8, np.uint8)
                np.bitwise_or.at(out, bits >> 3, (128 >> (bits & 7)).astype(np.uint8))
                rows = [out[a:b].tobytes() for a, b in zip(begins[:-1] // 8, begins[1:] // 8, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(sizes), pa.array(rows, pa.binary())], ["id", "size", "sketch"])

    return docs.mapInArrow(sketch, "id long, size long, sketch binary")


def _close(threshold: float):
    """Returns pairs from each document to the first that it reaches through sketches close enough for a link.

    Each n-gram that only one of two sets has changes one bit, so sketches differ in no more bits than the sets in n-grams.
    Folding a sketch in two gives the one of half as many bits. Sets whose sketches are further apart differ too much in size for a link.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, sizes, sketches = table.column("id").to_numpy(), table.column("size").to_numpy(), table.column("sketch").to_pylist()
        widths = np.array([len(s) for s in sketches])
        near = np.zeros((len(ids), len(ids)), bool)
        for width in np.unique(widths):
            own, twice = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
            same, halves = (np.frombuffer(b"".join(sketches[i] for i in rows), np.uint8).reshape(-1, width) for rows in (own, twice))
            both = np.concatenate([same, halves[::2] ^ halves[1::2]])
            ones, common = np.zeros(len(both), np.float32), np.zeros((len(own), len(both)), np.float32)
            for start in range(0, width, SKETCH // 8):
                bits = np.unpackbits(both[:, start : start + SKETCH // 8], axis=1).astype(np.float32)
                ones += bits.sum(1)
                common += bits[: len(own)] @ bits.T
            other = np.append(own, twice)
            for rows in np.array_split(np.arange(len(own)), -(-len(own) // ROWS)):
                differ = ones[rows, None] + ones - 2 * common[rows]
                found = differ <= (1 - threshold) / (1 + threshold) * (sizes[own[rows], None] + sizes[other]) + 1e-6
                near[np.ix_(own[rows], other)] = found
                near[np.ix_(other, own[rows])] = found.T
        label = _least_reached(near)
        return pa.table({"a": ids, "b": ids[label]}).filter(pa.array(label != np.arange(len(ids))))

    return compare


def _least_reached(linked: np.ndarray) -> np.ndarray:
    """Smallest row that each row of a symmetric matrix reaches."""
    np.fill_diagonal(linked, True)
    label = np.arange(len(linked))
    while True:
        least = np.concatenate([np.where(linked[rows], label, len(linked)).min(1) for rows in np.array_split(np.arange(len(linked)), -(-len(linked) // ROWS))])
        if (least == label).all():
            return label
        label = least


def _links(size: int, threshold: float):
    """Multiplies the sets of some documents and returns links from each to the first that it reaches."""

    def multiply(table: pa.Table) -> pa.Table:
        ids, sizes = table.column("id").to_numpy(), np.zeros(0, np.int64)
        slices = 1 + table.column("text").nbytes // (8 * GRAMS)
        held = [([], []) for _ in range(slices)]
        for column in table.column("text").chunks:
            for _, _, data, bounds in text_blocks(column):
                hashes, first = ngram_sets(data, bounds, size)
                doc, home = (len(sizes) + owners(first)).astype(np.int32), hashes % np.uint64(slices)
                for k, (grams, docs) in enumerate(held):
                    grams.append(hashes[home == k])
                    docs.append(doc[home == k])
                sizes = np.append(sizes, np.diff(first))
        overlap = np.zeros((len(sizes), len(sizes)), np.float32)
        while held:
            grams, owner = map(np.concatenate, held.pop())
            _, gram, seen = np.unique(grams, return_inverse=True, return_counts=True)
            shared = seen > 1
            column, doc = (np.cumsum(shared) - 1)[gram][shared[gram]], owner[shared[gram]]
            order = np.argsort(column, kind="stable")
            doc, column = doc[order], column[order]
            for start in range(0, int(shared.sum()), COLUMNS):
                part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
                block = np.zeros((len(sizes), min(COLUMNS, int(shared.sum()))), np.float32)
                block[doc[part], column[part] - start] = 1
                overlap += block @ block.T
        order = np.argsort(ids, kind="stable")
        linked = np.empty((len(ids), len(ids)), bool)
        for rows in np.array_split(np.arange(len(ids)), -(-len(ids) // ROWS)):
            own = order[rows]
            linked[rows] = ((1 + threshold) * overlap[own].astype(float) >= threshold * (sizes[own, None] + sizes) - 1e-6)[:, order]
        label = _least_reached(linked)
        ids = ids[order]
        return pa.table({"a": ids, "b": ids[label]}).filter(pa.array(label != np.arange(len(ids))))

    return multiply


def _possible(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id may be in ``ids``, and few others, so that a join shuffles fewer texts.

    Each id sets one of 64 * ``MARKS`` marks. The table of marks has a fixed greatest size,
    however many ids there are; with very many of them, more of the other rows stay.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(64 * MARKS))
    word, bit = F.shiftright(place, 6).alias("word"), F.pmod(place, F.lit(64)).cast("int")
    marks = ids.select(word, F.expr("1L").alias("one"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("marks"))
    marked = docs.withColumn("word", word).withColumn("bit", bit).join(F.broadcast(marks), "word")
    return marked.where("getbit(marks, bit) = 1").select(docs.columns)


def link_documents(docs: DataFrame, *, size: int = 3, threshold: float = 0.9, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Component (b, its smallest id) of every document (a) that is linked with a smaller id.

    Two documents are linked when their n-gram sets have a Jaccard similarity of ``threshold``
    or more. Documents without words are linked with nothing, and rows without an id are left
    out; equal ids count as one document. No link is missed, whatever the sets' sizes. Thresholds
    under 5/7 are refused.
    """
    if not LEAST_THRESHOLD <= threshold <= 1:
        raise ValueError(f"the threshold must lie between {LEAST_THRESHOLD:.3f} and 1")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    pairs = stored(candidate_pairs(docs, size=size, threshold=threshold), "ngram-pairs")
    homes = _tiles(_whole_groups(connected_components(pairs.where("not same").select("a", "b").distinct()), "b"))

    def compare(placed: DataFrame) -> DataFrame:
        links = _possible(docs, placed).join(placed, "id").groupBy("block", "low", "high").applyInArrow(_links(size, threshold), "a long, b long")
        return stored(links, "ngram-links")

    links = compare(homes.select("id", "block", F.col("own").alias("low"), F.col("own").alias("high")))
    large = homes.where("tiles > 1")
    if not large.isEmpty():
        shared = _whole_groups(pairs.where("not same").select("a", "b", "shared"), "shared").join(large.select(F.col("id").alias("a")), "a", "left_semi")
        meetings = _still_apart(_tiles(shared), connected_components(links))
        sketches = stored(_sketches(_possible(docs, meetings), size), "ngram-sketches")
        close = meetings.join(sketches, "id").groupBy("block", "low", "high").applyInArrow(_close(threshold), "a long, b long")
        homes = _tiles(_whole_groups(connected_components(close), "b"))
        links = links.unionByName(compare(homes.select("id", "block", F.col("own").alias("low"), F.col("own").alias("high"))))
        large = homes.where("tiles > 1")
    if not large.isEmpty():
        firsts = large.join(links, large["id"] == links["a"], "left_anti")
        few = firsts.groupBy("block").agg(F.count("*").alias("n")).where(F.col("n") <= TILE).select("block")
        links = links.unionByName(compare(firsts.join(few, "block").select("id", "block", F.lit(-1).alias("low"), F.lit(-1).alias("high"))))
        links = links.unionByName(compare(_still_apart(large, connected_components(links))))
    return connected_components(pairs.where("same").select("a", "b").unionByName(links))


def _whole_groups(pairs: DataFrame, group: str) -> DataFrame:
    """Group of every document in pairs (a, b), with the first of each group (b) as a member too."""
    return pairs.select("a", F.col(group).alias("block")).unionByName(pairs.select(F.col("b").alias("a"), F.col(group).alias("block"))).distinct()


def _tiles(groups: DataFrame) -> DataFrame:
    """Deal the documents (a) of each block to tiles of about ``TILE``."""
    number = groups.groupBy("block").agg(F.ceil(F.count("*") / TILE).cast("long").alias("tiles"))
    homes = groups.join(number, "block").select(F.col("a").alias("id"), "block", "tiles", F.pmod(F.xxhash64("a"), F.col("tiles")).alias("own"))
    return stored(homes, "ngram-blocks")


def _still_apart(large: DataFrame, found: DataFrame) -> DataFrame:
    """Where the documents of large blocks must meet so that all pairs of different components do.

    The largest component of a block stays in its tiles, and the others visit every tile. If
    these are too many, all pairs of tiles meet.
    """
    roots = found.select(F.col("a").alias("id"), F.col("b").alias("root"))
    rows = stored(large.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "ngram-roots")
    sizes = rows.groupBy("block", "root").agg(F.count("*").alias("n"))
    rest = sizes.groupBy("block").agg(F.max_by("root", "n").alias("main"), (F.sum("n") - F.max("n")).alias("rest")).where("rest > 0")
    tiles = F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)
    few = F.col("rest") <= TILE
    visits = F.when(few & (F.col("root") == F.col("main")), F.array("own")).when(few, tiles).otherwise(F.array_except(tiles, F.array("own")))
    placed = rows.join(rest, "block").withColumn("few", few).withColumn("other", F.explode(visits))
    low, high = F.when(F.col("few"), F.col("other")).otherwise(F.least("own", "other")), F.when(F.col("few"), F.col("other")).otherwise(F.greatest("own", "other"))
    return stored(placed.select("id", "block", low.alias("low"), high.alias("high")), "ngram-visits")


def join_documents(docs: DataFrame, *, size: int = 3, threshold: float = 0.9, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add n_ngrams (size of the set) and component_id to every document; see ``link_documents``.

    A document that is linked with no other is a component of its own.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column(batch.schema.get_field_index(text))):
                yield extended(batch.slice(row, end - row), n_ngrams=np.diff(ngram_sets(data, bounds, size)[1])).drop_columns([text])

    linked = link_documents(docs, size=size, threshold=threshold, key=key, text=text)
    schema = with_fields(docs.drop(text).schema, T.StructField("n_ngrams", T.LongType()))
    counted = docs.mapInArrow(count, schema)
    linked = linked.select(F.col("a").alias("_linked"), F.col("b").alias("_first"))
    joined = counted.join(linked, counted[key] == linked["_linked"], "left")
    return joined.withColumn("component_id", F.coalesce("_first", key)).drop("_linked", "_first")
