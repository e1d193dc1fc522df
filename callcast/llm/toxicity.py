"""Score documents for toxicity by their nearest labelled examples.

Examples are TF-IDF vectors over the words whose presence goes with the label. An inverted
index keeps each word's examples in blocks with the block's largest weight. A search takes
the blocks with the highest possible cosine first and leaves out those that can't reach the
nearest ones found, so the result is exact. The neighbours vote with weights that fall with
distance, and votes are turned into probabilities by a curve fitted on the examples, each
scored without itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callcast.llm.textbytes import LOWER, WORD, extended, look, owners, prefix_sums, span_hashes, text_blocks, with_fields, word_spans

BLOCK = 64


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every word of a block."""
    data = look(LOWER, data)
    starts, ends, first = word_spans(data, bounds, WORD)
    return span_hashes(prefix_sums(data), starts, ends), owners(first)


@dataclass
class Examples:
    """An inverted index of labelled examples."""

    ids: np.ndarray
    labels: np.ndarray
    words: np.ndarray
    rarity: np.ndarray
    first: np.ndarray
    posting: np.ndarray
    weight: np.ndarray
    top: np.ndarray
    empty_rate: float
    nearest: int
    curve: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, docs: list[np.ndarray], counts: list[np.ndarray], *, nearest: int, min_examples: int, min_association: float) -> Examples:
        """``docs``: distinct word hashes of each example; ``counts``: how often each occurs in it."""
        n, doc = len(ids), np.repeat(np.arange(len(ids)), [len(d) for d in docs])
        word, count = (np.concatenate([np.zeros(0, kind), *x]) for kind, x in ((np.uint64, docs), (np.int64, counts)))
        words, code = np.unique(word, return_inverse=True)
        seen = np.bincount(code, minlength=len(words))
        toxic, positives = np.bincount(code, labels[doc], minlength=len(words)), labels.sum()
        expected = seen * positives / max(n, 1)
        spread = expected * (1 - seen / max(n, 1)) * (1 - positives / max(n, 1))
        chosen = (seen >= min_examples) & ((toxic - expected) ** 2 > min_association * np.maximum(spread, 1e-9))
        rarity = np.log((1 + n) / (1 + seen[chosen])) + 1
        keep = chosen[code]
        code, doc = (np.cumsum(chosen) - 1)[code[keep]], doc[keep]
        weight = (1 + np.log(count[keep])) * rarity[code]
        weight /= np.sqrt(np.bincount(doc, weight**2, minlength=n))[doc]
        order = np.lexsort((doc, code))
        code, doc, weight = code[order], doc[order], weight[order]
        top = np.zeros((len(rarity), -(-n // BLOCK)))
        np.maximum.at(top, (code, doc // BLOCK), weight)
        bare = np.bincount(doc, minlength=n) == 0
        rate = (labels[bare].sum() + labels.mean()) / (bare.sum() + 1) if n else 0.0
        index = cls(ids, labels, words[chosen], rarity, np.searchsorted(code, np.arange(len(rarity) + 1)), doc, weight, top, float(rate), nearest)
        index._calibrate(code, doc, weight)
        return index

    def search(self, words: np.ndarray, weights: np.ndarray, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, highest first; ties go to earlier examples."""
        possible = weights @ self.top[words]
        order = np.argsort(-possible, kind="stable")
        least, done, found = 0.0, 0, np.zeros(self.top.shape[1] * BLOCK)
        size = 4 * (-(-self.nearest // BLOCK) + 1)
        while done < len(order):
            blocks = order[done : done + size]
            blocks = blocks[possible[blocks] >= max(least, 1e-12) - 1e-9]
            if not len(blocks):
                break
            wanted = np.zeros(self.top.shape[1], bool)
            wanted[blocks] = True
            for word, weight in zip(words, weights, strict=True):
                own = slice(self.first[word], self.first[word + 1])
                inside = wanted[self.posting[own] // BLOCK]
                found[self.posting[own][inside]] += weight * self.weight[own][inside]
            if without >= 0:
                found[without] = 0
            least = np.partition(found, -self.nearest)[-self.nearest] if len(found) > self.nearest else 0.0
            done, size = done + size, 4 * size
        best = np.flatnonzero(found >= max(least, 1e-12))
        best = best[np.argsort(-found[best], kind="stable")][: self.nearest]
        return best, found[best]

    def vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        """Share of the label among neighbours, weighted by distance, as log odds."""
        weight = 1 / (1.05 - np.minimum(cosine, 1))
        share = (weight @ self.labels[near] + self.labels.mean()) / (weight.sum() + 1)
        share = min(max(share, 1e-4), 1 - 1e-4)
        return float(np.log(share / (1 - share)))

    def score(self, near: np.ndarray, cosine: np.ndarray) -> float:
        slope, shift = self.curve
        return float(1 / (1 + np.exp(-(slope * self.vote(near, cosine) + shift)))) if len(near) else self.empty_rate

    def _calibrate(self, code: np.ndarray, doc: np.ndarray, weight: np.ndarray) -> None:
        order = np.argsort(doc, kind="stable")
        cuts = np.searchsorted(doc[order], np.arange(len(self.ids) + 1))
        votes, labels = [], []
        for i in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[i] : cuts[i + 1]]
            near, cosine = self.search(code[own], weight[own], without=i)
            if len(near):
                votes.append(self.vote(near, cosine))
                labels.append(self.labels[i])
        x, y, fit = np.array(votes), np.array(labels), np.array([1.0, 0.0])
        for _ in range(25 if len(x) else 0):
            p = 1 / (1 + np.exp(-(fit[0] * x + fit[1])))
            design, spread = np.stack([x, np.ones(len(x))]), p * (1 - p)
            slope = design @ (y - p) - (fit - [1, 0])
            fit = fit + np.clip(np.linalg.solve((design * spread) @ design.T + np.eye(2), slope), -1, 1)
        self.curve = (max(float(fit[0]), 0.1), float(fit[1]))


def sample_examples(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", key: str = "doc_id", limit: int = 10_000) -> DataFrame:
    """At most ``limit`` labelled documents (key, label, text), chosen by a hash of the key."""
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).na.drop()
    chosen = known.orderBy(F.xxhash64("key"), "key", "label").limit(limit)
    return docs.select(F.col(key).alias("key"), "text").join(F.broadcast(chosen), "key").select("key", "label", "text")


def score_toxicity(docs: DataFrame, examples: DataFrame, *, text: str = "text", nearest: int = 25, min_examples: int = 4, min_association: float = 20.0) -> DataFrame:
    """Add score (0 to 1), predicted (score at least 0.5) and evidence to every document.

    ``examples`` (key, label, text) is held in memory; ``sample_examples`` bounds it. Words
    count that stand in ``min_examples`` of them or more and whose chi-square with the label is
    over ``min_association``. Documents without such words, null and empty texts included, get
    the label's rate among examples without them, and no evidence. Otherwise evidence has the
    keys of the three nearest examples. Columns of the same names are replaced.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column(2)):
                words, doc = _words(data, bounds)
                each = [np.unique(words[doc == i], return_counts=True) for i in range(end - row)]
                arrays = [pa.array([w.tobytes() for w, _ in each]), pa.array([c.tobytes() for _, c in each])]
                rows = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *arrays], ["key", "label", "words", "counts"])

    rows = sorted(examples.mapInArrow(count, "key long, label int, words binary, counts binary").collect(), key=lambda r: (r["key"], r["words"]))
    index = Examples.build(
        np.array([r["key"] for r in rows], np.int64),
        np.array([r["label"] > 0 for r in rows], float),
        [np.frombuffer(r["words"], np.uint64) for r in rows],
        [np.frombuffer(r["counts"], np.int64) for r in rows],
        nearest=nearest,
        min_examples=min_examples,
        min_association=min_association,
    )
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: Examples = sent.value
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column(batch.schema.get_field_index(text))):
                scores, evidence = np.full(end - row, index.empty_rate), [[] for _ in range(row, end)]
                words, doc = _words(data, bounds)
                if len(index.words) and len(words):
                    place = np.minimum(np.searchsorted(index.words, words), len(index.words) - 1)
                    known = index.words[place] == words
                    pairs, counts = np.unique(doc[known] * len(index.words) + place[known], return_counts=True)
                    own, code = np.divmod(pairs, len(index.words))
                    weight = (1 + np.log(counts)) * index.rarity[code]
                    cuts = np.searchsorted(own, np.arange(end - row + 1))
                    for i in np.flatnonzero(np.diff(cuts)):
                        part = slice(cuts[i], cuts[i + 1])
                        near, cosine = index.search(code[part], weight[part] / np.linalg.norm(weight[part]))
                        scores[i], evidence[i] = index.score(near, cosine), index.ids[near[:3]].tolist()
                yield extended(batch.slice(row, end - row), score=scores, predicted=(scores >= 0.5).astype(np.int32), evidence=pa.array(evidence, pa.list_(pa.int64())))

    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()), T.StructField("evidence", T.ArrayType(T.LongType()))]
    return docs.mapInArrow(score, with_fields(docs.schema, *fields))
