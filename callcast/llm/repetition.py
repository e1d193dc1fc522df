"""Quality rules on repetition inside a document.

A suffix array over a document's words puts equal passages side by side. The common prefix
of neighbours is the longest repeat at each place, so the intervals of long common prefixes
give all maximal repeated passages. A document fails when their union covers too much of it,
or when a single repeat is too long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from callcast.llm.suffix_array import common_prefixes, suffix_array
from callcast.llm.textbytes import SPACE, extended, look, mix, owners, prefix_sums, span_hashes, text_blocks, with_fields, word_spans

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


def _totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags in each text."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _longest_repeats(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on stand elsewhere in the same document too."""
    order, levels = suffix_array(words ^ mix(doc.astype(np.uint64) + np.uint64(1)))
    shared = common_prefixes(order, levels)
    longest = np.empty(len(order), np.int64)
    longest[order] = np.maximum(shared, np.append(shared[1:], 0))
    return longest


def _covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Whether each word lies in a repeat of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    edges = np.bincount(starts, minlength=len(longest) + 1) - np.bincount(starts + longest[starts], minlength=len(longest) + 1)
    return np.cumsum(edges[: len(longest)]) > 0


def measure_repetition(
    docs: DataFrame,
    *,
    min_words: int = 50,
    window: int = 3,
    max_window_share: float = 0.5,
    min_repeat: int = 10,
    max_covered: float = 0.4,
    max_repeat: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Add counts on repetition and the verdicts base_failed and kept to every document.

    Words are runs without white space. n_repeat_words counts the words in ``window``-word
    passages that stand twice or more in the text. base_failed marks texts of fewer than
    ``min_words`` words and those where such words are over ``max_window_share`` of all.
    ``kept`` asks besides that repeats of ``min_repeat`` words or more cover at most
    ``max_covered`` of the words, and that no repeat is longer than ``max_repeat`` of them.
    Null and empty texts have no words and fail. Columns of the same names are replaced.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in text_blocks(batch.column(batch.schema.get_field_index(text))):
                starts, ends, first = word_spans(data, bounds, ~SPACE)
                longest = _longest_repeats(span_hashes(prefix_sums(data), starts, ends), owners(first))
                raw, n_words = data.tobytes(), np.diff(first)
                top = np.zeros(end - row, np.int64)
                np.maximum.at(top, owners(first), longest)
                repeat, covered = _totals(_covered(longest, window), first), _totals(_covered(longest, min_repeat), first)
                failed = (n_words < min_words) | (repeat > max_window_share * n_words)
                kept = ~failed & (covered <= max_covered * n_words) & (top <= max_repeat * n_words)
                values = (
                    n_words,
                    _totals(~look(SPACE, data) & (data & 0xC0 != 0x80), bounds),
                    _totals(look(_SYMBOL, data), bounds),
                    np.array([_repeated_lines(raw[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], np.int64),
                    repeat,
                    covered,
                    top,
                )
                yield extended(batch.slice(row, end - row), **dict(zip(_FIELDS, values, strict=True)), base_failed=failed, kept=kept)

    verdicts = [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
    return docs.mapInArrow(measure, with_fields(docs.schema, *(T.StructField(name, T.LongType()) for name in _FIELDS), *verdicts))
