"""Benchmark windows, repetition figures and repeated passages of random, made-up texts against plain Python."""

from __future__ import annotations

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callcast.llm import decontamination, ngram_join, repetition, substring_dedup


def _lower(text: str) -> str:
    """A-Z only, as the operators do."""
    return text.encode().lower().decode()


def test_benchmark_windows_in_random_texts(spark):
    pick = random.Random(7)
    some = lambda n: "".join(pick.choice(["aa", "Bb", "c1", "Éa", "漢"]) + pick.choice([" ", " ", ", ", "\n", "_"]) for _ in range(n))
    items = {i: some(n) for i, n in enumerate((3, 4, 6, 10, 11, 15, 25, 40))} | {90: "", 91: "?!", 92: None}
    texts = [None, "", "...", *items.values()]
    for _ in range(60):
        part = (items[pick.randrange(8)]).split(" ")
        start = pick.randrange(len(part))
        texts.append(some(pick.randrange(30)) + " ".join(part[start : start + pick.randrange(1, 40)]) + " " + some(pick.randrange(30)))
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))
    windows = collections.defaultdict(set)
    for item, text in items.items():
        own = words(text)
        for k in range(max(len(own) - 9, min(len(own), 1))):
            windows[tuple(own[k : k + 10])].add(item)

    found = decontamination.find_contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3),
        spark.createDataFrame(list(items.items()), "item_id long, text string"),
    )
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in found.collect()}
    for i, text in enumerate(texts):
        own, hit, seen = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if which := windows.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    seen |= which
        assert got[i] == (len(own), len(hit), sorted(seen)), text


def test_repetition_figures_of_random_texts(spark):
    pick = random.Random(8)
    texts = [None, "", " \n\t\n", "# $ %", "a\n\na\n a\na"]
    for _ in range(80):
        some = ["a", "bb", "#c", "é|", "漢字<>", "x\x1cy", *(f"w{i}" for i in range(pick.randrange(80)))]
        texts.append("".join(pick.choice(some) + pick.choice([" ", " ", "  ", "\n", "\r\n"]) for _ in range(pick.randrange(120))))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in repetition.measure_repetition(rows).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = collections.defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k : k + 3])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
            "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
        }
        assert {name: got[i][name] for name in want} == want, text
        assert not (got[i]["kept"] and want["base_failed"])


def test_repeated_passages_in_small_batches(spark):
    pick = random.Random(9)
    some = ["the same sixteen bytes", "a longer passage that many of the made-up texts have in common, ", "漢字", "x", " ", "zz"]
    texts = ["".join(pick.choice(some) for _ in range(pick.randrange(60))) for _ in range(80)]
    rows = spark.createDataFrame([*enumerate(texts), (60, texts[60])], "doc_id long, text string").repartition(3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        got = sorted((r["doc_id"], bytes(r["kept"])) for r in substring_dedup.remove_repeats(rows).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    raws = [(r["doc_id"], r["text"].encode()) for r in rows.collect()]
    first = {}
    for doc, raw in raws:
        for k in range(len(raw) - 49):
            first[raw[k : k + 50]] = min(doc, first.get(raw[k : k + 50], doc))
    want = []
    for doc, raw in raws:
        gone = {k + j for k in range(len(raw) - 49) if first[raw[k : k + 50]] < doc for j in range(50)}
        want.append((doc, bytes(b for k, b in enumerate(raw) if k not in gone)))
    assert got == sorted(want)


def _peak(rows) -> int:
    """Most bytes held while ``rows`` is read to its end."""
    tracemalloc.start()
    for _ in rows:
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_memory_for_repeated_passages_does_not_grow_with_the_partition():
    n, part = 5_000, bytes(range(70))

    def anchors(number, common):
        for k in range(number):
            at = np.arange(k * n, k * n + n)
            columns = [np.zeros(n, np.int64) if common else at // 3, at // 2, at, at, np.zeros(n, bool)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["name", "whole", "id", "at", "settled"])

    def parts(number):
        for k in range(number):
            at = np.arange(k * n, k * n + n)
            yield pa.RecordBatch.from_arrays([pa.array(at // 3), pa.array(at), pa.array(at), pa.array([part] * n, pa.binary())], ["name", "id", "place", "part"])

    for common in (False, True):
        _peak(substring_dedup.share(anchors(2, common)))
        assert _peak(substring_dedup.share(anchors(60, common))) < 1.5 * _peak(substring_dedup.share(anchors(3, common)))
    _peak(substring_dedup.compare(parts(2), 50))
    assert _peak(substring_dedup.compare(parts(40), 50)) < 1.5 * _peak(substring_dedup.compare(parts(3), 50))


def test_memory_for_candidate_pairs_does_not_grow_with_the_partition():
    def signed(number):
        for k in range(number):
            at = np.arange(k * 50_000, k * 50_000 + 50_000)
            yield pa.RecordBatch.from_arrays([pa.array(at // 4), pa.array(at // 2), pa.array(at)], ["part", "whole", "id"])

    _peak(ngram_join.pair_up(signed(2)))
    assert _peak(ngram_join.pair_up(signed(20))) < 1.5 * _peak(ngram_join.pair_up(signed(4)))
    pairs = pa.Table.from_batches(ngram_join.pair_up(signed(5)))
    assert len(pairs.filter(pc.invert(pairs.column("same")))) == 250_000 // 4


def test_cutting_spans_of_bytes_out_of_texts(spark):
    rows = [(1, "ab漢字cd é", [0, 1, 5, 8]), (2, "whole", []), (3, None, []), (4, "gone", [0, 4]), (5, "x y z", [2, 5])]
    cut = decontamination.remove_spans(spark.createDataFrame(rows, "doc_id long, text string, spans array<long>"))
    assert cut.columns == ["doc_id", "text", "spans"] and "InArrow" not in cut._jdf.queryExecution().toString()
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: "b漢cd é", 2: "whole", 3: None, 4: "", 5: "x "}
