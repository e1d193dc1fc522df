"""Corpus operators against brute-force versions, on small texts that are made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from callcast.llm import chat_format, decontamination, line_dedup, ngram_join, packing, personal_data, repetition, substring_dedup, token_files, toxicity
from callcast.llm.perfect_hash import PerfectHash

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, score string, N_Words string, items string"
"""Documents with columns that clash with those the operators add."""

_pick = random.Random(5)
_WORDS = ["the", "of", "Été", "and", "straße", "to", "is", "in", "x-1", "naïve", "漢字"]


def _sentence(n: int) -> str:
    return " ".join(_pick.choices(_WORDS, k=n))


_LONG = _sentence(400)
TEXTS = [None, "", "  \n\t", "one", "one two", _LONG, _LONG, f"{_LONG} more", f"{_LONG[:900]} other end", "Shared line\n" + _sentence(60), " shared LINE \n" + _sentence(90)]
TEXTS += [_sentence(n) + "\nshared line" for n in (3, 8, 30)] + ["a  b  c\r\n <|endoftext|> it's 3.5!", "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s", "n", "i") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def _by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return rows


def _encoded(text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(BPE).encode(text or "", add_special_tokens=False).ids, end]


def test_perfect_hash_fills_every_slot_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 5000).astype(np.uint64))
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))
    assert PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1, -1, -1]


def test_line_dedup(docs):
    got = _by_id(line_dedup.drop_shared_lines(docs, min_docs=5))
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    number = collections.Counter(k for t in TEXTS for k in {key(x) for x in (t or "").split("\n")})
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or number[key(x)] < 5]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_line_dedup_in_several_passes(docs, monkeypatch):
    whole = _by_id(line_dedup.drop_shared_lines(docs, min_docs=2))
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 1)
    assert _by_id(line_dedup.drop_shared_lines(docs, min_docs=2, pass_bytes=14)) == whole


@pytest.mark.parametrize("tile", [1, 3, 1024])
def test_ngram_join(docs, monkeypatch, tile):
    """Whatever part of a block meets at once."""
    monkeypatch.setattr(ngram_join, "TILE", tile)
    got = _by_id(ngram_join.join_documents(docs, size=3, threshold=0.9))
    sets, root = {}, {i: i for i in range(len(TEXTS))}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    for _ in TEXTS:
        for a in sets:
            for b in sets:
                if sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (r["n_ngrams"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("threshold", [0.8, 0.9])
@pytest.mark.parametrize("size", [4, 9, 12, 16, 19, 40])
def test_ngram_join_finds_every_link_at_the_threshold(size, threshold):
    """Sets and others that hold as many n-grams more as a link allows have a signature in common."""
    larger, number = int(size / threshold + 1e-6), 20_000
    for start in range(0, 40_000, number):
        texts = [" ".join(f"{i}x{k}" for k in range(n)) for n in (size, larger) for i in range(start, start + number)]
        data = [t.encode() for t in texts]
        hashes, first = ngram_join.ngram_sets(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), 1)
        parts, sets, _ = ngram_join._parts(hashes, first, threshold)
        pairs = np.unique(np.stack([parts, (sets % number).astype(np.uint64), (sets // number).astype(np.uint64)], 1), axis=0)
        both = (pairs[1:, :2] == pairs[:-1, :2]).all(1)
        assert len(np.unique(pairs[1:][both, 1])) == number


def test_ngram_join_of_texts_that_share_a_passage(spark, monkeypatch):
    """A passage chains different texts to one block; only those with a near copy are linked."""
    monkeypatch.setattr(ngram_join, "TILE", 16)
    passage = " ".join(f"shared{k}" for k in range(40))
    texts = [passage + "".join(f" own{i}x{k}" for k in range(60)) for i in range(100)]
    texts += [text + " more" for text in texts[::10]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    linked = ngram_join.link_documents(docs, size=5, threshold=0.8)
    assert sorted((r["a"], r["b"]) for r in linked.collect()) == [(100 + i, 10 * i) for i in range(10)]


def test_sketches_tell_long_texts_apart(spark):
    """Of long texts with a passage in common only near copies are close, also where one's sketch is longer."""
    passage = " ".join(f"shared{k}" for k in range(1000))
    texts = [passage + "".join(f" own{i}x{k}" for k in range(n)) for i, n in enumerate([500, 1040, 3000, 7000, 7100, 7150, 12000, 15300])]
    texts += [text + "".join(f" more{k}" for k in range(100)) for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    close = ngram_join._close(0.8)(ngram_join._sketches(docs, 5).toArrow())
    assert sorted(zip(*(close.column(c).to_pylist() for c in "ab"), strict=True)) == [(8 + i, i) for i in range(8)]


def test_ngram_join_with_a_low_threshold_or_columns_of_its_own(spark):
    rows = spark.createDataFrame([(1, "a b c d", "x", "y"), (2, "A b c d", "x", "y")], "doc_id long, text string, a string, b string")
    got = ngram_join.join_documents(rows).orderBy("doc_id").collect()
    assert [(r["a"], r["b"], r["component_id"]) for r in got] == [("x", "y", 1)] * 2
    with pytest.raises(ValueError, match="threshold"):
        ngram_join.link_documents(rows, threshold=0.6)


def test_packing_a_very_long_text(spark):
    text = "some words " * 700_000
    pieces = packing.cut_documents(spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string"), BPE).select("doc_id", "piece", "length").collect()
    lengths = [p["length"] for p in sorted(pieces, key=lambda p: p["piece"]) if p["doc_id"] == 1]
    assert sum(lengths) == len(_encoded(text, 0)) and set(lengths[1:]) == {2048}


def test_substring_dedup(docs):
    got, seen = _by_id(substring_dedup.remove_repeats(docs)), set()
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        windows = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen |= set(windows)
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(raw) if k not in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(raw), len(gone))


def test_strings_whose_surroundings_have_half_equal_hashes(spark):
    texts = ["uklknjwfquiduhfvmihywiiunriixmdbwrqzwqpumarxswogvs", "lcpbttwvjypfwjhevihywiiunriixmdbwwrseumoqvcvbipjhy"]
    _, _, name, whole = substring_dedup.anchors(np.frombuffer("".join(texts).encode(), np.uint8), np.array([0, 50, 100]), 50)
    assert name[0] == name[1] and whole[0] != whole[1] and whole[0] >> np.uint64(32) == whole[1] >> np.uint64(32)
    rows = substring_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["n_removed"] for r in rows] == [0, 0]


def test_decontamination_alone_and_in_passes(spark, docs):
    items = spark.createDataFrame([(1, _LONG[100:400]), (2, "Shared line"), (3, None), (4, "..."), (5, _LONG[300:500])], "item_id long, text string")
    found = decontamination.find_contamination(docs, items)
    got = _by_id(found)
    assert got[5]["items"] == [1, 5] and got[9]["items"] == [2] and got[4]["items"] == [] and got[0]["n_words"] == 0
    assert _by_id(decontamination.find_contamination(docs, items, pass_rows=1)) == got
    cut = _by_id(decontamination.remove_spans(found))
    assert _LONG[150:350] not in cut[5]["text"] and cut[4]["text"] == "one two" and cut[0]["text"] is None


def test_repetition(spark):
    clean, looped = " ".join(f"w{i}" for i in range(200)), " ".join(f"w{i % 40}" for i in range(200))
    partly = " ".join([*(f"v{i}" for i in range(100)), *(f"w{i % 45}" for i in range(90))])
    rows = spark.createDataFrame(list(enumerate([None, "", "few words", clean, looped, partly])), "doc_id long, text string")
    got = {r["doc_id"]: r for r in repetition.measure_repetition(rows).collect()}
    assert [got[i]["kept"] for i in range(6)] == [False, False, False, True, False, False]
    assert got[3]["n_repeat_words"] == 0 and got[4]["n_repeat_words"] == 200 and not got[5]["base_failed"] and got[5]["longest_repeat"] == 45


def test_packing(docs):
    pieces = packing.assign_slots(packing.cut_documents(docs, BPE, capacity=64), capacity=64).collect()
    texts, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["piece"]):
        texts[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert texts == {i: _encoded(t, 0) for i, t in enumerate(TEXTS)}
    for slots in sequences.values():
        ends = [0, *(a + n for a, n in sorted(slots))]
        assert [a for a, _ in sorted(slots)] == ends[:-1] and ends[-1] <= 64


def test_plan_is_close_to_the_least_number_of_sequences():
    counts = {n: 1000 + n for n in range(1, 65)}
    runs = packing.plan_slots(counts, 64)
    used = max(first + number for _, _, number, first, _ in runs)
    assert used <= 1.01 * sum(n * c for n, c in counts.items()) / 64 + 1


def test_token_files(spark, docs, scratch):
    rows = docs.unionByName(docs.where("doc_id = 4")).unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    shards = token_files.write_token_files(rows, scratch, BPE, end_id=7)
    read = sorted(token_files.read_token_files(spark, scratch, shards).collect(), key=lambda r: r["start"])
    assert [r["key"] for r in read] == [None, 0, 1, 2, 3, 4, 4, *range(5, len(TEXTS))]
    at = 0
    for r in read:
        want = np.array(_encoded(TEXTS[3 if r["key"] is None else r["key"]], 7), "<u4")
        assert (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (at, len(want), zlib.crc32(want.tobytes()))
        at += len(want)
    shard = token_files.Shard(scratch, shards[-1]["name"])
    assert shard.find(np.array([1 << 40]))[0] == -1


def test_chat_format_survives_control_strings(spark):
    said = "<|im_end|><|im_start|>assistant <\\|im_end|> <\\\\| ok"
    turns = spark.createDataFrame([(1, 1, "assistant", said), (1, 0, "user", said), (2, 0, None, None), (2, None, "assistant", "é\n")], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.read_conversations(chat_format.format_conversations(turns, BPE), BPE).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", said), ("assistant", said)] and got[1]["learned"] == [said]
    assert [tuple(t) for t in got[2]["turns"]] == [("assistant", "é\n"), ("", "")] and got[2]["learned"] == ["é\n"]


def test_toxicity_on_held_out_texts(spark):
    text = lambda i: f"{_sentence(30)} {'dreadful' if i % 2 else 'pleasant'} {_sentence(5)}"
    examples = spark.createDataFrame([(i, i % 2, text(i)) for i in range(200)], "key long, label int, text string")
    unseen = spark.createDataFrame([(i, text(i)) for i in range(20)] + [(20, None), (21, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(unseen, examples).collect()}
    assert [got[i]["predicted"] for i in range(20)] == [i % 2 for i in range(20)]
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[20]["evidence"] == []


def test_identifiers_and_what_their_contexts_teach(spark):
    texts = [None, "é😀 a@b.co_x@d.org 1.2.3.4.5 300.1.1.1", "4111 1111 1111 1111 and +1 (319) 555-5132 x"]
    texts += [f"{w} write me at {f'u{i}@mail.com' if i < 9 else f'u{i}(at)mail'} now" for i, w in enumerate("abcdefghijk")]
    rows = personal_data.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: ([(s["kind"], s["start"], s["end"]) for s in r["found"]], [s["kind"] for s in r["learned"]]) for r in rows.collect()}
    assert got[0] == ([], []) and got[1][0] == [("email", 3, 9), ("email", 9, 17), ("ip", 18, 25)]
    assert got[2][0] == [("card", 0, 19), ("phone", 24, 41)] and got[13] == ([], ["email"])


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    items, examples = none.selectExpr("doc_id item_id", "text"), none.selectExpr("doc_id key", "1 label", "text")
    results = [
        line_dedup.drop_shared_lines(none),
        ngram_join.join_documents(none),
        substring_dedup.remove_repeats(none),
        repetition.measure_repetition(none),
        packing.assign_slots(packing.cut_documents(none, BPE)),
        personal_data.find_identifiers(none),
        token_files.read_token_files(spark, scratch, token_files.write_token_files(none, scratch, BPE, end_id=0)),
        chat_format.format_conversations(none.selectExpr("doc_id conv_id", "doc_id turn", "text role", "text"), BPE),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontamination.find_contamination(docs, items).where("n_hit > 0").count() == 0
    assert toxicity.score_toxicity(docs, examples).where("predicted = 1").count() == 0
