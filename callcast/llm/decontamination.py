"""Find and remove passages of benchmark items in training documents.

Each block of documents becomes an FM-index: the last column of its sorted suffixes in a
wavelet tree, with every eighth suffix position and every run's first one stored. All test phrases search it backward
at once, by tree ranks, and the matches are located from the stored positions. Words that no
phrase contains can't be part of a match, so runs of phrase words are all that is indexed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callcast.llm.suffix_array import suffix_array
from callcast.llm.textbytes import LOWER, WORD, extended, look, owners, prefix_sums, span_hashes, text_blocks, with_fields, word_spans

_SAMPLE = 8


class FmIndex:
    """Full-text index of a sequence of symbols from 0 up; 0 separates runs and ends the sequence."""

    def __init__(self, symbols: np.ndarray):
        order, _ = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.below = np.append(0, np.cumsum(np.bincount(symbols)))
        self.ones, self.zeros, level = [], [], self.last
        self.bits = max(1, int(symbols.max()).bit_length())
        for bit in reversed(range(self.bits)):
            ones = level >> bit & 1
            self.ones.append(np.append(0, np.cumsum(ones)))
            self.zeros.append(len(level) - int(ones.sum()))
            level = np.concatenate([level[ones == 0], level[ones == 1]])
        self.sampled = np.where((order % _SAMPLE == 0) | (self.last == 0), order, -1)

    def _before(self, symbols: np.ndarray, *rows: np.ndarray) -> list[np.ndarray]:
        """For each row, the row of the suffix range of its symbol that as many such symbols precede."""
        rows = [np.zeros(len(symbols), np.int64), *rows]
        for bit, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros, strict=True):
            up = (symbols >> bit & 1).astype(bool)
            rows = [np.where(up, zeros + ones[x], x - ones[x]) for x in rows]
        return [self.below[symbols] + x - rows[0] for x in rows[1:]]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and position of every match. Rows of ``phrases`` are filled up with 0 on the left."""
        which = np.flatnonzero(phrases.max(1) < len(self.below) - 1)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[which, column]
            more = symbols > 0
            if more.any():
                low[more], high[more] = self._before(symbols[more], low[more], high[more])
            found = low < high
            which, low, high = which[found], low[found], high[found]
        number = high - low
        rows = np.repeat(low - np.cumsum(number) + number, number) + np.arange(number.sum())
        return np.repeat(which, number), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        at, left = np.empty(len(rows), np.int64), np.arange(len(rows))
        steps = 0
        while len(left):
            known = self.sampled[rows] >= 0
            at[left[known]] = self.sampled[rows[known]] + steps
            left, rows = left[~known], rows[~known]
            (rows,) = self._before(self.last[rows], rows)
            steps += 1
        return at


@dataclass
class Phrases:
    """Distinct test phrases as symbols, and the items that each one stands in."""

    words: np.ndarray
    phrases: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, items: np.ndarray, size: int) -> Phrases:
        """All ``size``-word windows of the texts; a shorter text is one phrase."""
        rows, owner = [], []
        for row, _, data, bounds in text_blocks(texts):
            hashes, first = _word_hashes(look(LOWER, data), bounds)[1:]
            for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                padded = np.concatenate([np.zeros(max(0, size - (b - a)) if b > a else 0, np.uint64), hashes[a:b]])
                if len(padded):
                    windows = np.lib.stride_tricks.sliding_window_view(padded, size)
                    rows.append(windows)
                    owner.append(np.full(len(windows), items[row + i]))
        table = np.concatenate(rows) if rows else np.zeros((0, size), np.uint64)
        words = np.unique(table[table > 0])
        symbols = np.where(table > 0, np.searchsorted(words, table) + 1, 0)
        phrases, which = np.unique(symbols, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate(owner) if owner else np.zeros(0, np.int64)], 1), axis=0)
        return cls(words, phrases, (phrases > 0).sum(1), np.searchsorted(pairs[:, 0], np.arange(len(phrases) + 1)), pairs[:, 1])

    def matches(self, hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and first word of every match in a block's words; none crosses documents."""
        if not len(self.phrases) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[place] == hashes
        begins = known & np.append(True, ~known[:-1] | (doc[1:] != doc[:-1]))
        run = np.cumsum(begins)
        sizes = np.bincount(run[known], minlength=run[-1] + 1)
        word = np.flatnonzero(known & (sizes[run] >= self.lengths.min()))
        if not len(word):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        gaps = np.flatnonzero(np.append(run[word][1:] != run[word][:-1], True)) + 1
        symbols, at = np.insert(place[word] + 1, gaps, 0), np.insert(word, gaps, -1)
        phrase, found = FmIndex(symbols).search(self.phrases)
        return phrase, at[found]


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, bounds, WORD)
    return (starts, ends), np.maximum(span_hashes(prefix_sums(data), starts, ends), np.uint64(1)), first


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, size: int = 10, text: str = "text", item: str = "item_id", pass_rows: int = 100_000) -> DataFrame:
    """Mark in every document the words of any ``size``-word window of a benchmark item.

    A word is a run of digits, letters a-z in any case and characters outside ASCII. Items of
    fewer words are one window each; items without words match nothing. Adds n_words, n_hit
    (words inside a match), items (ids of the matching items, ascending) and spans (merged byte
    ranges of the matches: start, end, start, end, ...), in place of columns so called. Null
    texts have no words. ``pass_rows`` bounds how many items are sent to the tasks at once;
    more of them take more passes over the documents.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType())]
    fields += [T.StructField(name, T.ArrayType(T.LongType())) for name in ("items", "spans")]
    schema = with_fields(docs.schema, *fields)
    for number, (ids, texts) in enumerate(_passes(benchmark.select(F.col(item).cast("long"), text), pass_rows)):
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases.of(texts, ids, size))
        docs = docs.mapInArrow(_marker(phrases, text, number > 0), schema)
    return docs


def _passes(benchmark: DataFrame, rows: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    part: list = []
    done = False
    for row in benchmark.na.drop().toLocalIterator():
        part.append(row)
        if len(part) == rows:
            yield np.array([r[0] for r in part]), pa.array([r[1] for r in part])
            part, done = [], True
    if part or not done:
        yield np.array([r[0] for r in part], np.int64), pa.array([r[1] for r in part], pa.string())


def _marker(phrases, text: str, again: bool):
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: Phrases = phrases.value
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column(batch.schema.get_field_index(text))):
                rows = batch.slice(row, end - row)
                (starts, ends), hashes, first = _word_hashes(look(LOWER, data), bounds)
                doc = owners(first)
                phrase, at = wanted.matches(hashes, doc)
                edges = np.bincount(at, minlength=len(doc) + 1) - np.bincount(at + wanted.lengths[phrase], minlength=len(doc) + 1)
                hit = np.cumsum(edges[: len(doc)]) > 0
                number = wanted.first[phrase + 1] - wanted.first[phrase]
                entry = np.repeat(wanted.first[phrase] - np.cumsum(number) + number, number) + np.arange(number.sum())
                pairs = np.stack([np.repeat(doc[at], number), wanted.items[entry]], 1)
                if again:
                    hit |= _earlier(rows, starts - bounds[doc], doc)
                    old = rows.column(rows.schema.get_field_index("items"))
                    pairs = np.concatenate([pairs, np.stack([np.asarray(old.value_parent_indices()), np.asarray(old.flatten())], 1)])
                pairs = np.unique(pairs, axis=0)
                opens = np.flatnonzero(hit & np.append(True, ~hit[:-1] | (doc[1:] != doc[:-1]))[: len(hit)])
                closes = np.flatnonzero(hit & np.append(~hit[1:] | (doc[1:] != doc[:-1]), True)[: len(hit)])
                spans = np.stack([starts[opens], ends[closes]], 1) - bounds[doc[opens]][:, None]
                cuts = np.arange(end - row + 1)
                yield extended(
                    rows,
                    n_words=np.diff(first),
                    n_hit=np.diff(np.append(0, np.cumsum(hit))[first]),
                    items=pa.ListArray.from_arrays(np.searchsorted(pairs[:, 0], cuts).astype(np.int32), pairs[:, 1]),
                    spans=pa.ListArray.from_arrays(2 * np.searchsorted(doc[opens], cuts).astype(np.int32), spans.ravel()),
                )

    return mark


def _earlier(rows: pa.RecordBatch, starts: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Words that lie in the spans of earlier passes."""
    hit = np.zeros(len(doc), bool)
    for i, spans in enumerate(rows.column(rows.schema.get_field_index("spans")).to_pylist()):
        if spans:
            own = np.flatnonzero(doc == i)
            hit[own] = np.searchsorted(spans, starts[own], "right") % 2 == 1
    return hit


def remove_spans(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Cut the byte ranges in column ``spans`` out of the texts; documents without any stay as they are."""
    spans = F.col("spans").cast("array<int>")

    def left(raw: Column) -> Column:
        edges = F.concat(F.array(F.lit(0)), spans, F.array(F.octet_length(raw)))
        pairs = F.sequence(F.lit(0), F.size(edges) - 2, F.lit(2))
        return F.array_join(F.transform(pairs, lambda i: raw.substr(edges[i] + 1, edges[i + 1] - edges[i]).cast("string")), "")

    cut = F.transform(F.array(F.col(text).cast("binary")), left)[0]
    return docs.withColumn(text, F.when(F.size("spans") > 0, cut).otherwise(F.col(text)))
