"""Merge conversations that begin alike into a trie, to see what a prefix cache would save.

The trie is peeled from its deepest turns upwards. At each depth the conversations that end there
are merged with what is left of longer ones. Each distinct sequence of turns becomes a node with
its totals, loses its last turn, and is grouped again with all that now look the same. One pass
finds the nodes and adds up their subtrees. Groups that are small enough are peeled several turns
at once in one task, so that a few very long conversations don't cost a round per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callcast.llm.storage import stored

WIDTH = 16
"""Bytes of the digest that stands for a sequence of turns."""

GROUP_TURNS = 100_000
"""Turns that a group may hold to be peeled several turns at once."""

ROOT = b""
_TOTALS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved")
_PEELED = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("path", pa.binary()), ("sizes", pa.list_(pa.int64()))]
    + [(name, pa.int64()) for name in _TOTALS]
)
_PEELED_SQL = "node binary, parent binary, depth int, path binary, sizes array<long>, conv_id long, n_convs long, n_children long, n_leaves long, saved long"


@dataclass
class Trie:
    """``nodes``, one row per distinct prefix, and ``ends``, the node where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's prefixes, from one turn to all: their digests, joined, and their last turns' bytes."""
    text, role = (F.coalesce(F.col(name), F.lit("")) for name in ("text", "role"))
    said = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", said.alias("said"), F.octet_length(text).cast("long").alias("size"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for said in batch.column(1).to_pylist():
                prefix, path = ROOT, []
                for part in said:
                    prefix = hashlib.blake2b(prefix + part, digest_size=WIDTH).digest()
                    path.append(prefix)
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary()), batch.column(2)], ["conv_id", "path", "sizes"])

    # Spark sorts nulls first, and equal turns by their digests.
    chained = ordered.select(F.col("conv_id").cast("long"), "turns.said", "turns.size").mapInArrow(chain, "conv_id long, path binary, sizes array<long>")
    if conversations is not None:
        others = conversations.select(F.col("conv_id").cast("long")).distinct().join(chained, "conv_id", "left_anti")
        chained = chained.unionByName(others.select("conv_id", F.lit(ROOT).alias("path"), F.array().cast("array<long>").alias("sizes")))
    return chained


def _prefix(depth: Column) -> Column:
    """Digest of an item's first ``depth`` turns; empty for none."""
    return F.substring("path", (depth - 1) * WIDTH + 1, F.lit(WIDTH))


def _merge(items: DataFrame, *by: str) -> DataFrame:
    """Items that look the same as one, their totals added up."""
    totals = [F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in _TOTALS[1:])]
    return items.groupBy(*by).agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"), *totals)


def _cut(items: DataFrame, deepest: int) -> int:
    """The least depth above which every group of items with one more turn in common is small."""
    depths = sorted({*range(min(deepest, 4)), *(x for k in range(2, 40) for x in (1 << k, 3 << k - 1) if x < deepest), deepest - 1})
    above = F.explode(F.filter(F.array(*map(F.lit, depths)), lambda depth: depth < F.col("depth")))
    groups = items.select("depth", "path", above.alias("above")).groupBy("above", _prefix(F.col("above") + 1).alias("top")).agg(F.sum("depth").alias("turns"))
    large = groups.where(F.col("turns") > GROUP_TURNS).agg(F.max("above")).first()[0]
    return 0 if large is None else next(d for d in [*depths, deepest - 1] if d > large or d == deepest - 1)


def _peel(above: int):
    """Turns a group of items into their nodes deeper than ``above``, and one item of that depth."""

    def peel(table: pa.Table) -> pa.Table:
        levels: dict[int, dict[bytes, list]] = {}
        for depth, path, sizes, *totals in zip(*(table.column(name).to_pylist() for name in ("depth", "path", "sizes", *_TOTALS)), strict=True):
            _add(levels, depth, path, sizes, totals)
        nodes, left = [], []
        for depth in range(max(levels), above, -1):
            for node, (path, sizes, (conv, convs, children, leaves, saved)) in levels.pop(depth, {}).items():
                leaves, saved = leaves or 1, saved + (convs - 1) * sizes[depth - 1]
                parent = path[(depth - 2) * WIDTH : (depth - 1) * WIDTH] if depth > 1 else ROOT
                nodes.append((node, parent, depth, conv, convs, children, leaves, saved))
                stripped = (depth - 1, path, sizes, [conv, convs, 1, leaves, saved])
                if depth - 1 > above:
                    _add(levels, *stripped)
                else:
                    left.append((depth - 1, path[: above * WIDTH], sizes[:above], *stripped[3]))
        names = ("depth", "path", "sizes", *_TOTALS)
        rows = [dict(zip(("node", "parent", "depth", *_TOTALS), node, strict=True)) | {"path": None, "sizes": None} for node in nodes]
        rows += [dict(zip(names, item, strict=True)) | {"node": None, "parent": None} for item in left]
        return pa.Table.from_pylist(rows, _PEELED)

    return peel


def _add(levels: dict, depth: int, path: bytes, sizes: list, totals: list) -> None:
    node = path[(depth - 1) * WIDTH : depth * WIDTH]
    found = levels.setdefault(depth, {}).get(node)
    if found is None:
        levels[depth][node] = (path, sizes, list(totals))
    else:
        own = found[2]
        own[0] = min(own[0], totals[0])
        for i in range(1, 5):
            own[i] += totals[i]


def _peel_one(items: DataFrame, depth: int) -> DataFrame:
    """As ``_peel`` for items of one depth, however many look the same."""
    merged = _merge(items, _prefix(F.lit(depth)).alias("node"))
    leaves = F.greatest("n_leaves", F.lit(1)).cast("long")
    saved = F.col("saved") + (F.col("n_convs") - 1) * F.get("sizes", F.lit(depth - 1))
    merged = merged.withColumns({"n_leaves": leaves, "saved": saved, "depth": F.lit(depth)})
    none, parent = F.lit(None).cast("binary"), _prefix(F.lit(depth - 1)) if depth > 1 else F.lit(ROOT)
    return merged.select("node", parent.alias("parent"), "depth", none.alias("path"), F.lit(None).cast("array<long>").alias("sizes"), *_TOTALS).unionByName(
        merged.select(
            none.alias("node"), none.alias("parent"), F.lit(depth - 1).alias("depth"), F.substring("path", 1, (depth - 1) * WIDTH).alias("path"),
            F.slice("sizes", 1, depth - 1).alias("sizes"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved",
        )
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text), whose nodes are distinct first turns.

    A conversation's turns are taken by number, those without one first; equal numbers in an
    order that depends on roles and texts only. Null roles and texts are empty. Conversations
    named in ``conversations`` (conv_id) without turns end at the root, which is there as soon
    as any conversation is. Other columns are ignored, and so are turns without a conv_id.

    Nodes: ``node`` and ``parent`` (digests; the root's are empty and null), depth, conv_id
    (smallest member), parent_conv_id, n_convs (conversations that begin so), n_children,
    n_leaves (childless nodes of the subtree, itself included) and saved_bytes: over the subtree,
    the UTF-8 bytes of the last turn's text for each conversation but the first. A
    conversation's digests must fit in memory, 24 bytes a turn; its texts need not.
    """
    turns = turns.where("conv_id is not null")
    conversations = None if conversations is None else conversations.where("conv_id is not null")
    paths = stored(_paths(turns, conversations), "conversation-paths")
    depth = F.size("sizes")
    ends = paths.select("conv_id", _prefix(depth).alias("node"))
    zero = F.lit(0).cast("long")
    ended = paths.select(depth.alias("depth"), "path", "sizes", "conv_id", F.lit(1).cast("long").alias("n_convs"), *(zero.alias(name) for name in _TOTALS[2:]))
    ended = stored(_merge(ended.withColumn("node", _prefix(depth)), "depth", "node").drop("node"), "trie-items")
    items, deepest, nodes = ended, ended.agg(F.max("depth")).first()[0], []
    while deepest:
        above = _cut(items, deepest)
        deep = items.where(F.col("depth") > above)
        if above == deepest - 1:
            peeled = _peel_one(deep, deepest)
        else:
            peeled = deep.groupBy(_prefix(F.lit(above + 1))).applyInArrow(_peel(above), _PEELED_SQL)
        peeled = stored(peeled, "peeled-turns")
        nodes.append(peeled.where("node is not null").drop("path", "sizes"))
        items = ended.where(F.col("depth") <= above).unionByName(peeled.where("node is null").drop("node", "parent"))
        deepest = above
    root = _merge(items, "depth").withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)).cast("long"))
    found = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), "depth", *_TOTALS)
    for part in nodes:
        found = found.unionByName(part)
    parents = found.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["node", "parent", "conv_id", F.col("depth").cast("long"), "parent_conv_id", *_TOTALS[1:4], F.col("saved").alias("saved_bytes")]
    return Trie(found.join(parents, "parent", "left").select(columns), ends)


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 (ends_sha256) of the ids of all conversations that end at each node, ascending and joined by commas.

    The ids of a node are read in order and never held together, however many there are.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or own != node:
                    if state is not None:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            yield _digests(done)
        if state is not None:
            yield _digests([(node, state.hexdigest())])

    ordered = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def _digests(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
