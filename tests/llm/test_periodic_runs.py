"""Periodic runs against a brute-force search, on words that are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from callcast.llm.periodic_runs import collapse_runs, periodic_runs


def _expected(words: list, min_length: int = 6, min_repeats: int = 4) -> list[tuple]:
    """(start, length, period) of every maximal run, from the definition."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start : end + period]
            smaller = any(part[p:] == part[:-p] for p in range(1, period))
            if end > start and len(part) >= max(min_length, min_repeats * period) and not smaller:
                found.append((start, len(part), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _words(pick: random.Random) -> list[int]:
    size, kinds = pick.randint(0, 70), pick.choice([1, 2, 3, 40])
    words = [pick.randrange(kinds) for _ in range(size)]
    start, period = pick.randint(0, size), pick.randint(1, 14)
    return words[:start] + [words[start + i % period] if start + i % period < size else 0 for i in range(size - start)]


def test_runs_of_random_words():
    pick = random.Random(3)
    for _ in range(3000):
        words = _words(pick)
        found = periodic_runs(np.array(words, np.uint64))
        assert list(zip(*(x.tolist() for x in found), strict=True)) == _expected(words)


@pytest.mark.parametrize(("min_length", "min_repeats"), [(2, 2), (10, 3)])
def test_other_limits(min_length, min_repeats):
    words = [1, 2, 1, 2, 1, 2, 3, 3, 4, 5, 6, 4, 5, 6, 4, 5, 6, 4]
    found = periodic_runs(np.array(words, np.uint64), min_length, min_repeats)
    assert list(zip(*(x.tolist() for x in found), strict=True)) == _expected(words, min_length, min_repeats)


def test_documents_side_by_side(spark):
    pick = random.Random(4)
    texts = [None, "", " \n\t ", "same", "same " * 30, "same same same", "é 漢字 é\n漢字  é 漢字\té 漢字 x", "loop of five words here " * 40_000]
    texts += [" ".join(f"w{word}" for word in _words(pick)) for _ in range(200)]
    rows = [(i, "mine", text, -1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, Runs string, text string, strongest int").repartition(3)
    got = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = _expected(words) if len(words) < 1000 else [(0, len(words), 5)]
        repeated = {k for start, size, period in runs for k in range(start + period, start + size)}
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=None)
        assert [tuple(run) for run in got[i]["runs"]] == runs
        assert (got[i]["strongest"] and tuple(got[i]["strongest"])) == best
        assert got[i]["collapsed"] == " ".join(word for k, word in enumerate(words) if k not in repeated)
    assert collapse_runs(docs.limit(0)).count() == 0
